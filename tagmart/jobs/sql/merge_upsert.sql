-- Facts of rows active since 2020 merged by question id into the fact of rows created before 2020.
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
t as (select question_id, creation_date, accepted_answer_id, score, view_count, answer_count, comment_count, favorite_count from stg where creation_date < timestamptz '2020-01-01 00:00:00+00'),
d as (select question_id, creation_date, accepted_answer_id, score, view_count, answer_count, comment_count, favorite_count from stg where last_activity_date >= timestamptz '2020-01-01 00:00:00+00')
select * from t where not exists (select 1 from d where d.question_id = t.question_id)
union all
select * from d
