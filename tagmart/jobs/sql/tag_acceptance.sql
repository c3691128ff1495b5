-- Tags ranked by acceptance rate over all time, more than 10000 questions.
with pairs as (
    select id as question_id, accepted_answer_id, date_trunc('day', creation_date) as date_day,
           unnest(string_split(lower(tags), '|')) as tag_name
    from posts_questions where tags is not null
),
daily as (
    select tag_name, date_day, count(distinct question_id) as total_questions,
           count(*) filter (where accepted_answer_id is not null) as questions_with_accepted_answer
    from pairs group by 1, 2
),
per_tag as (
    select tag_name as tag, cast(sum(total_questions) as bigint) as count_questions,
           cast(sum(questions_with_accepted_answer) as bigint) as questions_with_accepted
    from daily group by 1
)
select tag, count_questions, questions_with_accepted,
       count_questions - questions_with_accepted as questions_without_accepted,
       questions_with_accepted / nullif(count_questions, 0)::double as acceptance_rate
from per_tag where count_questions > 10000
order by acceptance_rate desc nulls last, tag
