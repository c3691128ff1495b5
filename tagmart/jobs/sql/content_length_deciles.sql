-- Outcome profile over ten equal-count buckets of body length and of title length.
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
),
long as (
    select 'body_length' as quality, body_length as value, question_id, answer_count, has_accepted_answer from star
    union all
    select 'title_length', title_length, question_id, answer_count, has_accepted_answer from star
),
b as (
    select *, ntile(10) over (partition by quality order by value asc nulls first, question_id, answer_count, has_accepted_answer) as decile
    from long
)
select quality, cast(decile as bigint) as decile, min(value) as min_value, max(value) as max_value,
       count(*) as total_questions,
       sign(sum(answer_count)) * ((200 * abs(sum(answer_count)) + count(*)) // (2 * count(*))) / 100.0 as avg_answers_per_question,
       (count(*) filter (where answer_count > 0)) / count(*)::double as answer_rate,
       (count(*) filter (where has_accepted_answer)) / count(*)::double as acceptance_rate
from b group by 1, 2 order by 1, 2
