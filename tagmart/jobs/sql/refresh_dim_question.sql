-- Lookback refresh of the question dimension built before 2020, volumes recounted.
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
t as (select question_id, title, body_length, title_length, has_been_edited, tag_count,
           case when tags is not null then nullif(array_to_string(list_sort(list_filter(string_split(tags, '|'), lambda x: x <> '')), '|'), '') end as tags_group, case when tags is not null then nullif(array_to_string(list_sort(list_filter(string_split(tags, '|'), lambda x: x <> '')), '|'), '') end as tag_combination, case when tags is not null then md5(coalesce(case when tags is not null then nullif(array_to_string(list_sort(list_filter(string_split(tags, '|'), lambda x: x <> '')), '|'), '') end, '_dbt_utils_surrogate_key_null_')) end as tags_group_id,
           has_accepted_answer, creation_date, last_activity_date, last_edit_date, owner_user_id, accepted_answer_id from stg where creation_date < timestamptz '2020-01-01 00:00:00+00'),
m as (select max(creation_date) as mc, max(last_edit_date) as me from t),
drows as (
    select stg.* from stg, m
    where m.mc is null or m.me is null
       or coalesce(stg.creation_date >= m.mc - interval 3 day, false)
       or coalesce(stg.last_edit_date >= m.me - interval 3 day, false)
),
d as (select question_id, title, body_length, title_length, has_been_edited, tag_count,
           case when tags is not null then nullif(array_to_string(list_sort(list_filter(string_split(tags, '|'), lambda x: x <> '')), '|'), '') end as tags_group, case when tags is not null then nullif(array_to_string(list_sort(list_filter(string_split(tags, '|'), lambda x: x <> '')), '|'), '') end as tag_combination, case when tags is not null then md5(coalesce(case when tags is not null then nullif(array_to_string(list_sort(list_filter(string_split(tags, '|'), lambda x: x <> '')), '|'), '') end, '_dbt_utils_surrogate_key_null_')) end as tags_group_id,
           has_accepted_answer, creation_date, last_activity_date, last_edit_date, owner_user_id, accepted_answer_id from drows),
merged as (
    select * from t where not exists (select 1 from d where d.question_id = t.question_id)
    union all
    select * from d
)
select question_id, title, body_length, title_length, has_been_edited, tag_count, tags_group,
       tag_combination, tags_group_id, count(*) over (partition by tags_group) as tag_combination_volume,
       has_accepted_answer, creation_date, last_activity_date, last_edit_date, owner_user_id, accepted_answer_id
from merged
