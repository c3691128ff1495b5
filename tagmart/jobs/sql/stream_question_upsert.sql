-- Final keyed question fact kept by the stream: the latest version of each question.
with latest as (
    select * from posts_questions
    qualify row_number() over (partition by id order by last_activity_date desc) = 1
)
select id as question_id, creation_date, accepted_answer_id, score, view_count,
       answer_count, comment_count, favorite_count
from latest
