-- Every version of every question, and what it changed.
with versions as (
    select distinct id, last_activity_date, title, body, nullif(array_to_string(list_sort(list_filter(string_split(lower(tags), '|'), lambda x: x <> '')), '|'), '') as tags_group from posts_questions
)
select id as question_id, row_number() over w as revision_number, last_activity_date as valid_from,
       lead(last_activity_date) over w as valid_to,
       row_number() over w > 1 and title is distinct from lag(title) over w as title_changed,
       row_number() over w > 1 and body is distinct from lag(body) over w as body_changed,
       row_number() over w > 1 and tags_group is distinct from lag(tags_group) over w as tags_changed,
       length(body) - lag(length(body)) over w as body_length_change
from versions window w as (partition by id order by last_activity_date)
