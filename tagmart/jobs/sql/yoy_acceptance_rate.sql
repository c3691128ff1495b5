-- Pooled year-over-year acceptance rate for single-tag python or vexql questions.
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
yearly as (
    select cast(extract(year from creation_date) as bigint) as question_year,
           count(distinct question_id) as total_questions,
           count(*) filter (where has_accepted_answer) as questions_with_accepted
    from star where tag_count = 1 and tags_group in ('python', 'vexql')
  and extract(year from creation_date) >= extract(year from current_date) - 15
    group by 1
),
r as (
    select *, questions_with_accepted / nullif(total_questions, 0)::double as acceptance_rate from yearly
),
p as (
    select *, lag(acceptance_rate) over (order by question_year) as prev_year_rate from r
)
select question_year, total_questions, questions_with_accepted, acceptance_rate, prev_year_rate,
       acceptance_rate - prev_year_rate as yoy_change,
       (acceptance_rate - prev_year_rate) / nullif(prev_year_rate, 0) as yoy_pct_change
from p order by question_year
