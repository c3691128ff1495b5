-- Staged rows within three days of the latest creation or edit time of a dimension built before 2020.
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
t as (select * from stg where creation_date < timestamptz '2020-01-01 00:00:00+00'),
m as (select max(creation_date) as mc, max(last_edit_date) as me from t)
select stg.* from stg, m
where m.mc is null or m.me is null
   or coalesce(stg.creation_date >= m.mc - interval 3 day, false)
   or coalesce(stg.last_edit_date >= m.me - interval 3 day, false)
