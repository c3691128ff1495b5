-- Tags used on questions but unknown to the tag table.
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
)
select tag_name, cast(sum(total_questions) as bigint) as total_questions, min(date_day) as first_day, max(date_day) as last_day
from ftd where tag_id is null group by 1
order by total_questions desc, tag_name
