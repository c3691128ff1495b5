-- Who answered which question, how soon, at what length, and whether it was accepted.
with latest as (select * from posts_questions qualify row_number() over (partition by id order by last_activity_date desc) = 1),
answers as (select * from posts_answers qualify row_number() over (partition by id) = 1)
select a.id as answer_id, a.parent_id as question_id, a.owner_user_id, a.score,
       coalesce(q.accepted_answer_id = a.id, false) as is_accepted, a.creation_date,
       (epoch_us(a.creation_date) - epoch_us(q.creation_date)) / 1e6 as latency_seconds,
       len(regexp_extract_all(regexp_replace(a.body, '<[^>]*>', ' ', 'g'), '[^ \t\n\r]+')) as word_count,
       u.reputation as author_reputation
from answers a left join latest q on q.id = a.parent_id left join users u on u.id = a.owner_user_id
