with recursive worded as (
    select doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') as words
    from documents
), shingles as (
    select distinct doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) as shingle
    from worded
    where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents left join shingles using (doc_id)
    group by doc_id
), links as (
    select one, other
    from (
        select a.doc_id as one, b.doc_id as other, count(*) as shared
        from shingles a join shingles b on a.shingle = b.shingle and a.doc_id != b.doc_id
        group by all
    )
    join sizes a on a.doc_id = one
    join sizes b on b.doc_id = other
    where 5 * shared >= 4 * (a.n_shingles + b.n_shingles - shared)
), reached as (
    select doc_id, doc_id as member from documents
    union
    select doc_id, other from reached join links on member = one
)
select doc_id,
    (select min(member) from reached where reached.doc_id = sizes.doc_id) as class_id,
    (select count(*) from links where one = sizes.doc_id) as n_links,
    n_shingles
from sizes
