-- One current row per question id: the version with the latest activity.
with latest as (
    select * from posts_questions
    qualify row_number() over (partition by id order by last_activity_date desc) = 1
)
select * from latest
