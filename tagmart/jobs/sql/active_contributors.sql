-- Different people active in the 28 days up to each day.
with latest as (select * from posts_questions qualify row_number() over (partition by id order by last_activity_date desc) = 1),
answers as (select * from posts_answers qualify row_number() over (partition by id) = 1),
remarks as (select * from comments qualify row_number() over (partition by id) = 1),
contributions as (
    select 'question' as kind, owner_user_id as user_id, creation_date, score from latest
    union all select 'answer', owner_user_id, creation_date, score from answers
    union all select 'comment', user_id, creation_date, null from remarks
),
active as (select distinct kind, user_id, cast(creation_date as date) as day from contributions where user_id is not null),
days as (
    select cast(unnest(generate_series(timestamp '2008-01-01', (select max(day) from active)::timestamp, interval 1 day)) as date) as date_day
)
select date_day, count(distinct user_id) filter (where kind = 'question') as askers,
       count(distinct user_id) filter (where kind = 'answer') as answerers,
       count(distinct user_id) filter (where kind = 'comment') as commenters, count(distinct user_id) as contributors
from days left join active on day between date_day - 27 and date_day group by 1
