-- Distinct raw tag strings with their canonical group and latest times.
with raw as (
    select lower(tags) as raw_tags, max(creation_date) as creation_date,
           max(last_edit_date) as last_edit_date
    from posts_questions where tags is not null group by 1
),
g as (
    select raw_tags, creation_date, last_edit_date,
           nullif(array_to_string(list_sort(list_filter(string_split(raw_tags, '|'), lambda x: x <> '')), '|'), '') as grp
    from raw
)
select raw_tags, grp as tags_group, grp as tag_combination,
       md5(coalesce(grp, '_dbt_utils_surrogate_key_null_')) as tags_group_id,
       creation_date, last_edit_date
from g
