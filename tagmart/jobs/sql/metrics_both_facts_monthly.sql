-- Monthly question totals beside monthly tag totals.
with fq as (
    select id as question_id, creation_date, accepted_answer_id, score, view_count,
           answer_count, comment_count, favorite_count
    from posts_questions
),
pairs as (
    select id as question_id, accepted_answer_id, answer_count, view_count, comment_count, score, favorite_count,
           date_trunc('day', creation_date) as date_day, unnest(string_split(lower(tags), '|')) as tag_name
    from posts_questions where tags is not null
),
ftd as (
    select p.tag_name, p.date_day, l.tag_id,
           count(distinct p.question_id) as total_questions,
           cast(sum(p.answer_count) as bigint) as total_answers,
           count(*) filter (where p.accepted_answer_id is not null) as questions_with_accepted_answer,
           count(*) filter (where p.answer_count > 0) as questions_with_answers,
           cast(sum(p.view_count) as bigint) as total_views,
           cast(sum(p.comment_count) as bigint) as total_comments,
           cast(sum(p.score) as bigint) as total_score,
           cast(sum(p.favorite_count) as bigint) as total_favorites
    from pairs p left join (select tag_name, min(id) as tag_id from tags where tag_name is not null group by 1) l
      on p.tag_name = l.tag_name
    group by 1, 2, 3
),
q as (
    select date_trunc('month', creation_date) as metric_time__month, count(distinct question_id) as total_questions,
           (count(*) filter (where accepted_answer_id is not null)) / nullif(count(distinct question_id), 0)::double as acceptance_rate
    from fq group by 1
),
t as (
    select date_trunc('month', date_day) as metric_time__month,
           cast(sum(total_questions) as bigint) as tag_total_questions,
           (sum(questions_with_accepted_answer)) / nullif(sum(total_questions), 0)::double as tag_acceptance_rate
    from ftd group by 1
)
select coalesce(q.metric_time__month, t.metric_time__month) as metric_time__month,
       q.total_questions, q.acceptance_rate, t.tag_total_questions, t.tag_acceptance_rate
from q full outer join t on q.metric_time__month = t.metric_time__month
order by 1
