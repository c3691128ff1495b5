-- Questions whose answer counter differs from their distinct answer rows.
with latest as (
    select * from posts_questions
    qualify row_number() over (partition by id order by last_activity_date desc) = 1
),
a as (select parent_id, count(distinct id) as answer_rows from posts_answers where parent_id is not null group by 1)
select l.id as question_id, l.answer_count, coalesce(a.answer_rows, 0) as answer_rows
from latest l left join a on a.parent_id = l.id
where l.answer_count is null or l.answer_count <> coalesce(a.answer_rows, 0)
