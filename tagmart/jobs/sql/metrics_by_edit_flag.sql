-- Outcome metrics by edit flag.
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
select has_been_edited as question__has_been_edited, count(distinct question_id) as total_questions, (sum(answer_count)) / nullif(count(distinct question_id), 0)::double as avg_answers_per_question, (count(*) filter (where answer_count > 0)) / nullif(count(distinct question_id), 0)::double as answer_rate, (count(*) filter (where accepted_answer_id is not null)) / nullif(count(distinct question_id), 0)::double as acceptance_rate
from fq_dq group by 1
