-- Staged questions created before 2008.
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
)
select question_id, creation_date from stg where creation_date < timestamptz '2008-01-01 00:00:00+00'
