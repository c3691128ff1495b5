-- The 23 declared checks of the staged questions.
with stg as (
    select id as question_id, title, body, accepted_answer_id,
           accepted_answer_id is not null as has_accepted_answer,
           answer_count, comment_count, creation_date, favorite_count,
           last_activity_date, last_edit_date, owner_user_id, score,
           lower(tags) as tags, view_count,
           cast(length(body) as bigint) as body_length,
           cast(length(title) as bigint) as title_length,
           last_edit_date is not null as has_been_edited,
           cast(len(string_split(tags, '|')) as bigint) as tag_count
    from posts_questions
),
r as (
    select 'stg_questions' as model_name, 'not_null:question_id' as check_name, 'error' as severity, cast((select count(*) from stg where question_id is null) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'not_null:title' as check_name, 'error' as severity, cast((select count(*) from stg where title is null) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'not_null:has_accepted_answer' as check_name, 'error' as severity, cast((select count(*) from stg where has_accepted_answer is null) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'not_null:answer_count' as check_name, 'error' as severity, cast((select count(*) from stg where answer_count is null) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'not_null:comment_count' as check_name, 'error' as severity, cast((select count(*) from stg where comment_count is null) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'not_null:creation_date' as check_name, 'error' as severity, cast((select count(*) from stg where creation_date is null) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'not_null:score' as check_name, 'error' as severity, cast((select count(*) from stg where score is null) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'not_null:tags' as check_name, 'error' as severity, cast((select count(*) from stg where tags is null) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'not_null:view_count' as check_name, 'error' as severity, cast((select count(*) from stg where view_count is null) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'not_null:title_length' as check_name, 'error' as severity, cast((select count(*) from stg where title_length is null) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'not_null:has_been_edited' as check_name, 'error' as severity, cast((select count(*) from stg where has_been_edited is null) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'not_null:tag_count' as check_name, 'error' as severity, cast((select count(*) from stg where tag_count is null) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'unique:question_id' as check_name, 'error' as severity, cast((select count(*) from (select question_id from stg where question_id is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'relationship:owner_user_id' as check_name, 'warn' as severity, cast((select count(*) from stg where owner_user_id is not null and owner_user_id not in (select id from users where id is not null)) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'min:answer_count' as check_name, 'error' as severity, cast((select count(*) from stg where answer_count < 0) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'min:comment_count' as check_name, 'error' as severity, cast((select count(*) from stg where comment_count < 0) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'min:favorite_count' as check_name, 'error' as severity, cast((select count(*) from stg where favorite_count < 0) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'min:view_count' as check_name, 'error' as severity, cast((select count(*) from stg where view_count < 0) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'min:title_length' as check_name, 'error' as severity, cast((select count(*) from stg where title_length < 1) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'min:tag_count' as check_name, 'error' as severity, cast((select count(*) from stg where tag_count < 1) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'min:creation_date' as check_name, 'error' as severity, cast((select count(*) from stg where creation_date < timestamptz '2008-01-01 00:00:00+00') as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'expression:accepted_flag' as check_name, 'error' as severity, cast((select count(*) from stg where not (has_accepted_answer = (accepted_answer_id is not null))) as bigint) as failures
    union all
    select 'stg_questions' as model_name, 'expression:edited_flag' as check_name, 'error' as severity, cast((select count(*) from stg where not (has_been_edited = (last_edit_date is not null))) as bigint) as failures
)
select model_name, check_name, severity, failures,
       case when failures = 0 then 'pass' when severity = 'warn' then 'warn' else 'fail' end as status
from r
