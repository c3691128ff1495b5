-- Daily tag fact: one row per (tag piece, UTC creation day).
with stg as (
    select id as question_id, accepted_answer_id, answer_count, comment_count,
           creation_date, favorite_count, score, view_count, lower(tags) as tags
    from posts_questions
),
pairs as (
    select s.*, unnest(string_split(s.tags, '|')) as tag_name
    from stg s where s.tags is not null
),
daily as (
    select tag_name, date_trunc('day', creation_date) as date_day,
           count(distinct question_id) as total_questions,
           cast(sum(answer_count) as bigint) as total_answers,
           count(*) filter (where accepted_answer_id is not null) as questions_with_accepted_answer,
           count(*) filter (where answer_count > 0) as questions_with_answers,
           cast(sum(view_count) as bigint) as total_views,
           cast(sum(comment_count) as bigint) as total_comments,
           cast(sum(score) as bigint) as total_score,
           cast(sum(favorite_count) as bigint) as total_favorites
    from pairs group by 1, 2
),
lookup as (select tag_name, min(id) as tag_id from tags where tag_name is not null group by 1)
select md5(d.tag_name || '-' || strftime(d.date_day, '%Y-%m-%d')) as tag_daily_id,
       l.tag_id, d.tag_name, d.date_day, d.total_questions, d.total_answers,
       d.questions_with_accepted_answer, d.questions_with_answers, d.total_views,
       d.total_comments, d.total_score, d.total_favorites
from daily d left join lookup l on d.tag_name = l.tag_name
