-- Questions, answers and acceptance per creation day.
with fq as (
    select id as question_id, creation_date, accepted_answer_id, score, view_count,
           answer_count, comment_count, favorite_count
    from posts_questions
)
select date_trunc('day', creation_date) as metric_time__day, count(distinct question_id) as total_questions,
       cast(sum(answer_count) as bigint) as total_answers, (count(*) filter (where accepted_answer_id is not null)) / nullif(count(distinct question_id), 0)::double as acceptance_rate
from fq group by 1 order by 1
