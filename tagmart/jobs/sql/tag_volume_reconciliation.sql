-- Each tag's source counter beside the questions the daily fact counts for it.
with pairs as (
    select id as question_id, date_trunc('day', creation_date) as date_day,
           unnest(string_split(lower(tags), '|')) as tag_name
    from posts_questions where tags is not null
),
ftd as (
    select p.tag_name, p.date_day, l.tag_id, count(distinct p.question_id) as total_questions
    from pairs p left join (select tag_name, min(id) as tag_id from tags where tag_name is not null group by 1) l
      on p.tag_name = l.tag_name
    group by 1, 2, 3
),
c as (select tag_id, cast(sum(total_questions) as bigint) as counted from ftd where tag_id is not null group by 1)
select t.id as tag_id, t.tag_name, t."count" as tag_volume, coalesce(c.counted, 0) as counted_questions,
       t."count" - coalesce(c.counted, 0) as difference
from tags t left join c on c.tag_id = t.id
