-- Question fact: one row per raw row, key, time and measures.
select id as question_id, creation_date, accepted_answer_id, score, view_count,
       answer_count, comment_count, favorite_count
from posts_questions
