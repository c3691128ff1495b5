-- Questions that get the answer they accept within seven days, by month.
with latest as (select * from posts_questions qualify row_number() over (partition by id order by last_activity_date desc) = 1),
answers as (select distinct id, parent_id, creation_date from posts_answers)
select date_trunc('month', q.creation_date) as metric_time__month, count(*) as total_questions,
       count(*) filter (where a.creation_date >= q.creation_date and a.creation_date <= q.creation_date + interval 7 days)
           as converted_questions,
       converted_questions::double / total_questions as conversion_rate
from latest q left join answers a on a.id = q.accepted_answer_id and a.parent_id = q.id group by 1
