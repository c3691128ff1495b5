-- Tag-map rows whose group is not canonical.
with raw as (select distinct lower(tags) as raw_tags from posts_questions where tags is not null),
g as (
    select raw_tags, nullif(array_to_string(list_sort(list_filter(string_split(raw_tags, '|'), lambda x: x <> '')), '|'), '') as tags_group from raw
),
r as (
    select raw_tags, tags_group,
           nullif(array_to_string(list_sort(list_filter(string_split(tags_group, '|'), lambda x: x <> '')), '|'), '') as reordered_tags_group
    from g
)
select raw_tags, tags_group, reordered_tags_group from r
where tags_group is not null
  and (tags_group is distinct from reordered_tags_group or starts_with(tags_group, '|') or ends_with(tags_group, '|'))
