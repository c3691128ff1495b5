-- Lookback refresh of the tag-string map built before 2020.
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
t as (
    select tags as raw_tags, max(creation_date) as creation_date, max(last_edit_date) as last_edit_date
    from stg where tags is not null and creation_date < timestamptz '2020-01-01 00:00:00+00' group by 1
),
m as (select max(creation_date) as mc, max(last_edit_date) as me from t),
d as (
    select tags as raw_tags, max(stg.creation_date) as creation_date, max(stg.last_edit_date) as last_edit_date
    from stg, m
    where stg.tags is not null
      and (m.mc is null or m.me is null
           or coalesce(stg.creation_date >= m.mc - interval 3 day, false)
           or coalesce(stg.last_edit_date >= m.me - interval 3 day, false))
    group by 1
),
u as (
    select raw_tags, max(creation_date) as creation_date, max(last_edit_date) as last_edit_date
    from (select * from t union all select * from d) group by 1
),
g as (
    select raw_tags, nullif(array_to_string(list_sort(list_filter(string_split(raw_tags, '|'), lambda x: x <> '')), '|'), '') as grp,
           creation_date, last_edit_date
    from u
)
select raw_tags, grp as tags_group, grp as tag_combination,
       md5(coalesce(grp, '_dbt_utils_surrogate_key_null_')) as tags_group_id, creation_date, last_edit_date
from g
