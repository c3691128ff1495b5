-- Share of each month's new contributors who are active in later months.
with latest as (select * from posts_questions qualify row_number() over (partition by id order by last_activity_date desc) = 1),
answers as (select * from posts_answers qualify row_number() over (partition by id) = 1),
remarks as (select * from comments qualify row_number() over (partition by id) = 1),
contributions as (
    select 'question' as kind, owner_user_id as user_id, creation_date, score from latest
    union all select 'answer', owner_user_id, creation_date, score from answers
    union all select 'comment', user_id, creation_date, null from remarks
),
months as (select distinct user_id, date_trunc('month', creation_date) as month from contributions where user_id is not null),
cohorts as (select *, min(month) over (partition by user_id) as cohort_month from months),
sizes as (select cohort_month, count(distinct user_id) as n from cohorts group by 1)
select c.cohort_month, date_diff('month', c.cohort_month, month) as months_since, any_value(n) as cohort_users,
       count(*) as active_users, count(*)::double / any_value(n) as retention_rate
from cohorts c join sizes s on s.cohort_month = c.cohort_month group by 1, 2
