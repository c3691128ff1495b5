-- Question dimension: staged attributes, canonical group and group volume.
with stg as (
    select id as question_id, title, accepted_answer_id, creation_date, last_activity_date,
           last_edit_date, owner_user_id, lower(tags) as tags,
           cast(length(body) as bigint) as body_length, cast(length(title) as bigint) as title_length,
           last_edit_date is not null as has_been_edited,
           accepted_answer_id is not null as has_accepted_answer,
           cast(len(string_split(lower(tags), '|')) as bigint) as tag_count
    from posts_questions
),
canon as (
    select distinct tags as raw_tags,
           nullif(array_to_string(list_sort(list_filter(string_split(tags, '|'), lambda x: x <> '')), '|'), '') as grp
    from stg where tags is not null
),
joined as (
    select s.*, c.grp as tags_group,
           case when c.raw_tags is not null then md5(coalesce(c.grp, '_dbt_utils_surrogate_key_null_')) end as tags_group_id
    from stg s left join canon c on s.tags = c.raw_tags
)
select question_id, title, body_length, title_length, has_been_edited, tag_count,
       tags_group, tags_group as tag_combination, tags_group_id,
       count(*) over (partition by tags_group) as tag_combination_volume,
       has_accepted_answer, creation_date, last_activity_date, last_edit_date,
       owner_user_id, accepted_answer_id
from joined
