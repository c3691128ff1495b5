-- Tag totals and acceptance rate by order-of-magnitude band of the source tag volume.
with pairs as (
    select id as question_id, accepted_answer_id, date_trunc('day', creation_date) as date_day,
           unnest(string_split(lower(tags), '|')) as tag_name
    from posts_questions where tags is not null
),
ftd as (
    select p.tag_name, p.date_day, l.tag_id, count(distinct p.question_id) as total_questions,
           count(*) filter (where p.accepted_answer_id is not null) as questions_with_accepted_answer
    from pairs p left join (select tag_name, min(id) as tag_id from tags where tag_name is not null group by 1) l
      on p.tag_name = l.tag_name
    group by 1, 2, 3
),
banded as (
    select f.*, case when t."count" <= 0 then 0
                     when t."count" > 0 then cast(pow(10, length(cast(t."count" as varchar)) - 1) as bigint)
                end as band
    from ftd f left join tags t on f.tag_id = t.id
)
select band as tag__tag_volume_band,
       cast(sum(total_questions) as bigint) as tag_total_questions,
       cast(sum(questions_with_accepted_answer) as bigint) as tag_questions_with_accepted_answer,
       sum(questions_with_accepted_answer) / nullif(sum(total_questions), 0)::double as tag_acceptance_rate
from banded group by 1 order by 1 nulls first
