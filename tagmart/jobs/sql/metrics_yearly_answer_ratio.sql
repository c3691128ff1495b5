-- Yearly answers per question for single-tag python or vexql questions, by tag.
with fq as (
    select id as question_id, creation_date, accepted_answer_id, score, view_count,
           answer_count, comment_count, favorite_count
    from posts_questions
),
dq as (
    select id as question_id, last_edit_date is not null as has_been_edited,
           cast(len(string_split(lower(tags), '|')) as bigint) as tag_count,
           case when tags is not null then nullif(array_to_string(list_sort(list_filter(string_split(lower(tags), '|'), lambda x: x <> '')), '|'), '') end as tags_group,
           last_edit_date
    from posts_questions
),
dqv as (
    select *, count(*) over (partition by tags_group) as tag_combination_volume from dq
),
fq_dq as (
    select f.*, d.has_been_edited, d.tag_count, d.tags_group, d.tag_combination_volume, d.last_edit_date
    from fq f left join dqv d on f.question_id = d.question_id
)
select tags_group as question__tags_group, date_trunc('year', creation_date) as metric_time__year,
       tag_count as question__tag_count, count(distinct question_id) as total_questions, cast(sum(answer_count) as bigint) as total_answers, (cast(sum(answer_count) as bigint)) / nullif(count(distinct question_id), 0)::double as question_to_answer_ratio
from fq_dq where tag_count = 1 and tags_group in ('python', 'vexql')
group by 1, 2, 3
order by metric_time__year nulls first, question__tags_group nulls first
