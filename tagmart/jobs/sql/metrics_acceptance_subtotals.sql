-- Questions and acceptance by every subset of tag count, year and edit flag.
with pairs as (
    select f.id, f.accepted_answer_id, len(string_split(d.tags, '|')) as tag_count, date_trunc('year', f.creation_date) as year,
           d.last_edit_date is not null as edited
    from posts_questions f join posts_questions d on d.id = f.id
)
select concat_ws(',', case when grouping(tag_count) = 0 then 'question__tag_count' end,
                 case when grouping(year) = 0 then 'metric_time__year' end,
                 case when grouping(edited) = 0 then 'question__has_been_edited' end) as grouped_by,
       tag_count as question__tag_count, year as metric_time__year, edited as question__has_been_edited,
       count(distinct id) as total_questions, count(accepted_answer_id)::double / count(distinct id) as acceptance_rate
from pairs group by cube (tag_count, year, edited)
