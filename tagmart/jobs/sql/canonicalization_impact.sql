-- One-row summary of what canonicalisation collapses.
with stg as (
    select id as question_id, lower(tags) as tags, len(string_split(lower(tags), '|')) as tag_count
    from posts_questions
),
canon as (
    select distinct tags as raw_tags,
           nullif(array_to_string(list_sort(list_filter(string_split(tags, '|'), lambda x: x <> '')), '|'), '') as grp
    from stg where tags is not null
),
sizes as (select grp, count(*) as n from canon group by grp),
shared_raw as (
    select c.raw_tags from canon c join sizes s on c.grp is not distinct from s.grp where s.n >= 2
),
q as (
    select count(distinct question_id) as total_questions,
           count(distinct question_id) filter (where tag_count > 1) as multi_tag_questions,
           count(distinct question_id) filter (where tags in (select raw_tags from shared_raw)) as questions_regrouped
    from stg
),
m as (
    select count(*) as distinct_raw_strings,
           count(distinct grp) + max(case when grp is null then 1 else 0 end) as distinct_groups
    from canon
)
select q.total_questions, q.multi_tag_questions, m.distinct_raw_strings,
       cast(m.distinct_groups as bigint) as distinct_groups,
       cast(m.distinct_raw_strings - m.distinct_groups as bigint) as strings_collapsed,
       q.questions_regrouped,
       case when q.total_questions > 0 then 1 - m.distinct_raw_strings / q.total_questions::double end as work_saved
from q, m
