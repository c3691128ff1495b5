-- The seven declared checks of the staged tags.
with t as (select id as tag_id, tag_name, "count" as questions_count from tags),
r as (
    select 'stg_tags' as model_name, 'not_null:tag_id' as check_name, 'error' as severity, cast((select count(*) from t where tag_id is null) as bigint) as failures
    union all
    select 'stg_tags' as model_name, 'not_null:tag_name' as check_name, 'error' as severity, cast((select count(*) from t where tag_name is null) as bigint) as failures
    union all
    select 'stg_tags' as model_name, 'not_null:questions_count' as check_name, 'error' as severity, cast((select count(*) from t where questions_count is null) as bigint) as failures
    union all
    select 'stg_tags' as model_name, 'unique:tag_id' as check_name, 'error' as severity, cast((select count(*) from (select tag_id from t where tag_id is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'stg_tags' as model_name, 'unique:tag_name' as check_name, 'error' as severity, cast((select count(*) from (select tag_name from t where tag_name is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'stg_tags' as model_name, 'regex:tag_name' as check_name, 'error' as severity, cast((select count(*) from t where tag_name is not null and not regexp_full_match(tag_name, '[a-z0-9+#.-]+')) as bigint) as failures
    union all
    select 'stg_tags' as model_name, 'min:questions_count' as check_name, 'error' as severity, cast((select count(*) from t where questions_count < 0) as bigint) as failures
)
select model_name, check_name, severity, failures,
       case when failures = 0 then 'pass' when severity = 'warn' then 'warn' else 'fail' end as status
from r
