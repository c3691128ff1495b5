-- Canonical combinations ranked by acceptance rate, more than 1000 questions.
with stg as (
    select id as question_id, title, accepted_answer_id, answer_count, comment_count, creation_date,
           last_edit_date, score, view_count, lower(tags) as tags,
           cast(length(body) as bigint) as body_length, cast(length(title) as bigint) as title_length,
           last_edit_date is not null as has_been_edited,
           accepted_answer_id is not null as has_accepted_answer,
           cast(len(string_split(lower(tags), '|')) as bigint) as tag_count,
           case when tags is not null then nullif(array_to_string(list_sort(list_filter(string_split(lower(tags), '|'), lambda x: x <> '')), '|'), '') end as tags_group
    from posts_questions
),
star as (
    select f.question_id, f.answer_count, f.comment_count, f.score, f.view_count,
           d.body_length, d.title_length, d.has_been_edited, d.has_accepted_answer,
           d.tag_count, d.tags_group, d.tags_group as tag_combination, d.creation_date
    from stg f join stg d on f.question_id = d.question_id
)
select tag_combination, tag_count as count_tags,
       count(distinct question_id) as count_questions,
       cast(sum(answer_count) as bigint) as count_answers,
       count(*) filter (where has_accepted_answer) as questions_with_accepted,
       count(*) filter (where not has_accepted_answer) as questions_without_accepted,
       (count(*) filter (where has_accepted_answer)) / nullif(count(distinct question_id), 0)::double as acceptance_rate
from star group by 1, 2
having count(distinct question_id) > 1000
order by acceptance_rate desc nulls last, tag_combination nulls first, count_tags nulls first
