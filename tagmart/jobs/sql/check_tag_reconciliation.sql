-- Tags whose daily total is below their single-tag question rows.
with stg as (
    select id as question_id, title, body, accepted_answer_id,
           accepted_answer_id is not null as has_accepted_answer,
           answer_count, comment_count, creation_date, favorite_count,
           last_activity_date, last_edit_date, owner_user_id, score,
           lower(tags) as tags, view_count,
           cast(length(body) as bigint) as body_length,
           cast(length(title) as bigint) as title_length,
           last_edit_date is not null as has_been_edited,
           cast(len(string_split(tags, '|')) as bigint) as tag_count
    from posts_questions
),
pairs as (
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
),
d as (
    select case when tags is not null then nullif(array_to_string(list_sort(list_filter(string_split(tags, '|'), lambda x: x <> '')), '|'), '') end as tag_name,
           count(*) as dim_questions_count
    from stg where tag_count = 1 group by 1
),
m as (select tag_name, cast(sum(total_questions) as bigint) as mart_questions_count from ftd group by 1)
select d.tag_name, d.dim_questions_count, m.mart_questions_count
from d join m on d.tag_name = m.tag_name
where m.mart_questions_count < d.dim_questions_count
