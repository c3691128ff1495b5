-- The 23 declared checks of the daily tag fact.
with pairs as (
    select id as question_id, accepted_answer_id, answer_count, view_count, comment_count, score, favorite_count,
           date_trunc('day', creation_date) as date_day, unnest(string_split(lower(tags), '|')) as tag_name
    from posts_questions where tags is not null
),
ftd as (
    select md5(p.tag_name || '-' || strftime(p.date_day, '%Y-%m-%d')) as tag_daily_id,
           p.tag_name, p.date_day,
           count(distinct p.question_id) as total_questions,
           cast(sum(p.answer_count) as bigint) as total_answers,
           count(*) filter (where p.accepted_answer_id is not null) as questions_with_accepted_answer,
           count(*) filter (where p.answer_count > 0) as questions_with_answers,
           cast(sum(p.view_count) as bigint) as total_views,
           cast(sum(p.comment_count) as bigint) as total_comments,
           cast(sum(p.score) as bigint) as total_score,
           cast(sum(p.favorite_count) as bigint) as total_favorites
    from pairs p group by p.tag_name, p.date_day
),
r as (
    select 'fact_tag_daily' as model_name, 'not_null:tag_daily_id' as check_name, 'error' as severity, cast((select count(*) from ftd where tag_daily_id is null) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'not_null:tag_name' as check_name, 'error' as severity, cast((select count(*) from ftd where tag_name is null) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'not_null:date_day' as check_name, 'error' as severity, cast((select count(*) from ftd where date_day is null) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'not_null:total_questions' as check_name, 'error' as severity, cast((select count(*) from ftd where total_questions is null) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'not_null:total_answers' as check_name, 'error' as severity, cast((select count(*) from ftd where total_answers is null) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'not_null:questions_with_accepted_answer' as check_name, 'error' as severity, cast((select count(*) from ftd where questions_with_accepted_answer is null) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'not_null:questions_with_answers' as check_name, 'error' as severity, cast((select count(*) from ftd where questions_with_answers is null) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'not_null:total_views' as check_name, 'error' as severity, cast((select count(*) from ftd where total_views is null) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'not_null:total_comments' as check_name, 'error' as severity, cast((select count(*) from ftd where total_comments is null) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'not_null:total_score' as check_name, 'error' as severity, cast((select count(*) from ftd where total_score is null) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'unique:tag_daily_id' as check_name, 'error' as severity, cast((select count(*) from (select tag_daily_id from ftd where tag_daily_id is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'unique_combination:tag_name,date_day' as check_name, 'error' as severity, cast((select count(*) from (select tag_name, date_day from ftd group by 1, 2 having count(*) > 1)) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'min:date_day' as check_name, 'error' as severity, cast((select count(*) from ftd where date_day < timestamptz '2008-01-01 00:00:00+00') as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'min:total_questions' as check_name, 'error' as severity, cast((select count(*) from ftd where total_questions < 1) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'min:total_answers' as check_name, 'error' as severity, cast((select count(*) from ftd where total_answers < 0) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'min:questions_with_accepted_answer' as check_name, 'error' as severity, cast((select count(*) from ftd where questions_with_accepted_answer < 0) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'min:questions_with_answers' as check_name, 'error' as severity, cast((select count(*) from ftd where questions_with_answers < 0) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'min:total_views' as check_name, 'error' as severity, cast((select count(*) from ftd where total_views < 0) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'min:total_comments' as check_name, 'error' as severity, cast((select count(*) from ftd where total_comments < 0) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'min:total_favorites' as check_name, 'error' as severity, cast((select count(*) from ftd where total_favorites < 0) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'expression:accepted_le_questions' as check_name, 'error' as severity, cast((select count(*) from ftd where not (questions_with_accepted_answer <= total_questions)) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'expression:answered_le_questions' as check_name, 'error' as severity, cast((select count(*) from ftd where not (questions_with_answers <= total_questions)) as bigint) as failures
    union all
    select 'fact_tag_daily' as model_name, 'expression:answers_ge_answered' as check_name, 'error' as severity, cast((select count(*) from ftd where not (total_answers >= questions_with_answers)) as bigint) as failures
)
select model_name, check_name, severity, failures,
       case when failures = 0 then 'pass' when severity = 'warn' then 'warn' else 'fail' end as status
from r
