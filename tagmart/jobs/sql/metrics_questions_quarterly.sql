-- Questions, answer rate and acceptance by quarter.
with fq as (
    select id as question_id, creation_date, accepted_answer_id, score, view_count,
           answer_count, comment_count, favorite_count
    from posts_questions
)
select date_trunc('quarter', creation_date) as metric_time__quarter, count(distinct question_id) as total_questions,
       count(*) filter (where answer_count > 0) as questions_with_answers, count(*) filter (where accepted_answer_id is not null) as questions_with_accepted_answer,
       (count(*) filter (where answer_count > 0)) / nullif(count(distinct question_id), 0)::double as answer_rate, (count(*) filter (where accepted_answer_id is not null)) / nullif(count(distinct question_id), 0)::double as acceptance_rate
from fq group by 1 order by 1
