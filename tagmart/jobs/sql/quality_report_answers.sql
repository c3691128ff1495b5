-- The ten declared checks of the staged answers.
with a as (
    select id as answer_id, body, comment_count, creation_date, last_activity_date, last_edit_date,
           owner_user_id, parent_id as question_id, score
    from posts_answers
),
r as (
    select 'stg_answers' as model_name, 'not_null:answer_id' as check_name, 'error' as severity, cast((select count(*) from a where answer_id is null) as bigint) as failures
    union all
    select 'stg_answers' as model_name, 'not_null:comment_count' as check_name, 'error' as severity, cast((select count(*) from a where comment_count is null) as bigint) as failures
    union all
    select 'stg_answers' as model_name, 'not_null:creation_date' as check_name, 'error' as severity, cast((select count(*) from a where creation_date is null) as bigint) as failures
    union all
    select 'stg_answers' as model_name, 'not_null:question_id' as check_name, 'error' as severity, cast((select count(*) from a where question_id is null) as bigint) as failures
    union all
    select 'stg_answers' as model_name, 'not_null:score' as check_name, 'error' as severity, cast((select count(*) from a where score is null) as bigint) as failures
    union all
    select 'stg_answers' as model_name, 'unique:answer_id' as check_name, 'error' as severity, cast((select count(*) from (select answer_id from a where answer_id is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'stg_answers' as model_name, 'relationship:owner_user_id' as check_name, 'warn' as severity, cast((select count(*) from a where owner_user_id is not null and owner_user_id not in (select id from users where id is not null)) as bigint) as failures
    union all
    select 'stg_answers' as model_name, 'relationship:question_id' as check_name, 'warn' as severity, cast((select count(*) from a where question_id is not null and question_id not in (select id from posts_questions where id is not null)) as bigint) as failures
    union all
    select 'stg_answers' as model_name, 'min:comment_count' as check_name, 'error' as severity, cast((select count(*) from a where comment_count < 0) as bigint) as failures
    union all
    select 'stg_answers' as model_name, 'min:creation_date' as check_name, 'error' as severity, cast((select count(*) from a where creation_date < timestamptz '2008-01-01 00:00:00+00') as bigint) as failures
)
select model_name, check_name, severity, failures,
       case when failures = 0 then 'pass' when severity = 'warn' then 'warn' else 'fail' end as status
from r
