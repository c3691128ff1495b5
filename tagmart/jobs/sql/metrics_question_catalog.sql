-- Every question measure and ratio by month.
with fq as (
    select id as question_id, creation_date, accepted_answer_id, score, view_count,
           answer_count, comment_count, favorite_count
    from posts_questions
)
select date_trunc('month', creation_date) as metric_time__month,
       count(distinct question_id) as total_questions, cast(sum(answer_count) as bigint) as total_answers, count(*) filter (where accepted_answer_id is not null) as questions_with_accepted_answer,
       count(*) filter (where answer_count > 0) as questions_with_answers, cast(sum(view_count) as bigint) as total_views,
       cast(sum(comment_count) as bigint) as total_comments, cast(sum(score) as bigint) as total_score,
       cast(sum(favorite_count) as bigint) as total_favorites,
       (count(*) filter (where accepted_answer_id is not null)) / nullif(count(distinct question_id), 0)::double as acceptance_rate, (count(*) filter (where answer_count > 0)) / nullif(count(distinct question_id), 0)::double as answer_rate,
       (sum(answer_count)) / nullif(count(distinct question_id), 0)::double as avg_answers_per_question,
       (sum(answer_count)) / nullif(count(distinct question_id), 0)::double as question_to_answer_ratio,
       (sum(view_count)) / nullif(count(distinct question_id), 0)::double as avg_views_per_question,
       (sum(comment_count)) / nullif(count(distinct question_id), 0)::double as avg_comments_per_question,
       (sum(score)) / nullif(count(distinct question_id), 0)::double as avg_score_per_question
from fq group by 1 order by 1
