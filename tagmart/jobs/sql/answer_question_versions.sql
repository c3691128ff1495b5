-- The version of its question that each answer was written for.
with versions as (
    select *, row_number() over (partition by id order by last_activity_date) as revision
    from (select distinct id, last_activity_date, coalesce(last_edit_date, creation_date) as text_from, title, body,
                 nullif(array_to_string(list_sort(list_filter(string_split(lower(tags), '|'), lambda x: x <> '')), '|'), '') as tags_group from posts_questions)
),
newest as (select * from versions qualify row_number() over (partition by id order by revision desc) = 1),
answers as (select distinct id, parent_id, creation_date from posts_answers),
seen as (
    select a.id, a.parent_id, coalesce(max(v.revision) filter (where v.text_from <= a.creation_date), 1) as revision
    from answers a join versions v on v.id = a.parent_id group by 1, 2
)
select s.id as answer_id, s.parent_id as question_id, s.revision as revision_number, n.revision - s.revision as later_revisions,
       v.title is distinct from n.title or v.body is distinct from n.body or v.tags_group is distinct from n.tags_group as is_outdated
from seen s join versions v on v.id = s.parent_id and v.revision = s.revision join newest n on n.id = s.parent_id
