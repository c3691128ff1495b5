-- Daily tag rows with more accepted pairs than questions.
with pairs as (
    select id as question_id, accepted_answer_id, answer_count, view_count, comment_count, score, favorite_count,
           date_trunc('day', creation_date) as date_day, unnest(string_split(lower(tags), '|')) as tag_name
    from posts_questions where tags is not null
),
ftd as (
    select md5(p.tag_name || '-' || strftime(p.date_day, '%Y-%m-%d')) as tag_daily_id,
           p.tag_name, p.date_day,
           count(distinct p.question_id) as total_questions,
           cast(sum(p.answer_count) as bigint) as total_answers,
           count(*) filter (where p.accepted_answer_id is not null) as questions_with_accepted_answer,
           count(*) filter (where p.answer_count > 0) as questions_with_answers,
           cast(sum(p.view_count) as bigint) as total_views,
           cast(sum(p.comment_count) as bigint) as total_comments,
           cast(sum(p.score) as bigint) as total_score,
           cast(sum(p.favorite_count) as bigint) as total_favorites
    from pairs p group by p.tag_name, p.date_day
)
select tag_name, date_day, questions_with_accepted_answer, total_questions from ftd where not (questions_with_accepted_answer <= total_questions)
