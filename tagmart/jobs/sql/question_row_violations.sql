-- Staged question rows failing a row-level check, with the sorted names of the checks failed.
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
v as (
    select question_id, last_activity_date, list_filter([
        case when coalesce(not (has_accepted_answer = (accepted_answer_id is not null)), false) then 'expression:accepted_flag' end,
        case when coalesce(not (has_been_edited = (last_edit_date is not null)), false) then 'expression:edited_flag' end,
        case when coalesce(answer_count < 0, false) then 'min:answer_count' end,
        case when coalesce(comment_count < 0, false) then 'min:comment_count' end,
        case when coalesce(creation_date < timestamptz '2008-01-01 00:00:00+00', false) then 'min:creation_date' end,
        case when coalesce(favorite_count < 0, false) then 'min:favorite_count' end,
        case when coalesce(tag_count < 1, false) then 'min:tag_count' end,
        case when coalesce(title_length < 1, false) then 'min:title_length' end,
        case when coalesce(view_count < 0, false) then 'min:view_count' end,
        case when coalesce(answer_count is null, false) then 'not_null:answer_count' end,
        case when coalesce(comment_count is null, false) then 'not_null:comment_count' end,
        case when coalesce(creation_date is null, false) then 'not_null:creation_date' end,
        case when coalesce(has_accepted_answer is null, false) then 'not_null:has_accepted_answer' end,
        case when coalesce(has_been_edited is null, false) then 'not_null:has_been_edited' end,
        case when coalesce(question_id is null, false) then 'not_null:question_id' end,
        case when coalesce(score is null, false) then 'not_null:score' end,
        case when coalesce(tag_count is null, false) then 'not_null:tag_count' end,
        case when coalesce(tags is null, false) then 'not_null:tags' end,
        case when coalesce(title is null, false) then 'not_null:title' end,
        case when coalesce(title_length is null, false) then 'not_null:title_length' end,
        case when coalesce(view_count is null, false) then 'not_null:view_count' end
    ], lambda x: x is not null) as failed_checks
    from stg
)
select question_id, last_activity_date, failed_checks from v where len(failed_checks) > 0
