-- The lines of the extract and the images of the change feed, with text and filter fields cleaned.
cleaned_images AS (
    SELECT change_id, change_type, committed_at, rec_id, ps_product_id,
           po_mstr_num, lp_yyyy_mm, po_create_date, total_ordered_units,
           coalesce(NOT regexp_full_match(trim(confidence_score, ' '), '([0-9]+([.][0-9]+)?)?'), false) AS shifted,
           nullif(regexp_replace(trim(COLUMNS([
               'vendor_name', 'vendor_style', 'product_description', 'department_description', 'class_name',
               'category_name', 'buyer_name', 'export_country', 'source_region', 'import_domestic', 'banner',
               'department_num', 'class_num'
           ]), ' '), '(?i)^(none|null|n/a|na|nan|-|[.])$', ''), '')
    FROM (SELECT * FROM po_lines UNION ALL BY NAME SELECT * FROM po_line_changes)
)

judged_images AS (
    SELECT *,
           if(upper(import_domestic) = 'IMPORT', export_country, NULL) AS text_country,
           concat_ws(' | ',
               'vendor_name: ' || vendor_name, 'vendor_style: ' || vendor_style,
               'product_description: ' || product_description,
               'department_description: ' || department_description, 'class_name: ' || class_name,
               'category_name: ' || category_name, 'buyer_name: ' || buyer_name,
               'export_country: ' || text_country) AS embed_text,
           coalesce(trim(rec_id, ' ') <> '', false) AND embed_text <> '' AS usable
    FROM cleaned_images
)

judged_lines AS (
    SELECT *, if(trim(ps_product_id, ' ') <> '', ps_product_id, NULL) AS label
    FROM judged_images WHERE change_id IS NULL
)

usable_lines AS (
    SELECT * FROM judged_lines WHERE usable AND NOT shifted
)

search_rows AS (
    SELECT rec_id, ps_product_id, vendor_name, vendor_style, product_description, department_description,
           class_name, category_name, buyer_name, export_country, source_region, import_domestic, banner,
           department_num, class_num, embed_text
    FROM usable_lines
)

labelled_rows AS (
    SELECT * FROM search_rows WHERE trim(ps_product_id, ' ') <> ''
)

shifted_lines AS (
    SELECT * FROM po_lines WHERE NOT regexp_full_match(trim(confidence_score, ' '), '([0-9]+([.][0-9]+)?)?')
)

sound_cells AS (
    SELECT field_name, trim(field_value, ' ') AS field_value,
           lower(trim(field_value, ' ')) IN ('none', 'null', 'n/a', 'na', 'nan', '-', '.') AS is_placeholder
    FROM (SELECT * FROM po_lines EXCEPT ALL SELECT * FROM shifted_lines)
    UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (COLUMNS(*)))
)

filter_cells AS (
    SELECT rec_id, embed_text, field_name, field_value
    FROM search_rows UNPIVOT (field_value FOR field_name IN (
        source_region, export_country, import_domestic, banner, department_num, class_num))
)

products AS (
    SELECT embed_text, min(rec_id) AS rec_id, min(label) AS ps_product_id, count(*) AS source_row_count,
           list_sort(list(DISTINCT rec_id))[1:20] AS source_rec_ids,
           min(vendor_name) AS vendor_name, min(vendor_style) AS vendor_style,
           min(product_description) AS product_description,
           min(department_description) AS department_description, min(class_name) AS class_name,
           min(category_name) AS category_name, min(buyer_name) AS buyer_name,
           min(export_country) AS export_country, min(source_region) AS source_region,
           min(import_domestic) AS import_domestic, min(banner) AS banner,
           min(department_num) AS department_num, min(class_num) AS class_num,
           count(DISTINCT label) > 1 AS label_ambiguous, min(text_country) AS text_country
    FROM usable_lines GROUP BY embed_text
)

cluster_sizes AS (
    SELECT ps_product_id, count(*) AS lines, count(DISTINCT embed_text) AS texts
    FROM labelled_rows GROUP BY ALL
)

first_labels AS (
    SELECT rec_id, line_no, if(trim(ps_product_id, ' ') <> '', ps_product_id, NULL) AS label
    FROM cluster_labels WHERE trim(rec_id, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY line_no) = 1
)

latest_changes AS (
    SELECT * FROM judged_images
    WHERE change_type IN ('insert', 'update', 'delete') AND trim(rec_id, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY committed_at DESC, change_id DESC) = 1
)

synced_rows AS (
    SELECT * FROM search_rows ANTI JOIN latest_changes USING (rec_id)
    UNION ALL
    SELECT rec_id, ps_product_id, vendor_name, vendor_style, product_description, department_description,
           class_name, category_name, buyer_name, export_country, source_region, import_domestic, banner,
           department_num, class_num, embed_text
    FROM latest_changes WHERE change_type <> 'delete' AND usable AND NOT shifted
)

usable_vectors AS (
    SELECT rec_id, embedding::DOUBLE[] AS embedding FROM line_vectors
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
      AND len([x FOR x IN embedding IF x <> 0]) > 0
)

feed_vectors AS (
    SELECT embed_text, arg_min(embedding::DOUBLE[], change_id) AS embedding
    FROM latest_changes JOIN change_vectors USING (change_id)
    WHERE change_type <> 'delete' AND usable AND NOT shifted
      AND len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
      AND len([x FOR x IN embedding IF x <> 0]) > 0
    GROUP BY embed_text
)

synced_line_entries AS (
    SELECT line.*, coalesce(kept.embedding, reused.embedding, fed.embedding) AS embedding,
           CASE WHEN kept.embedding IS NOT NULL THEN 'kept' WHEN reused.embedding IS NOT NULL THEN 'reused'
                WHEN fed.embedding IS NOT NULL THEN 'embedded' ELSE 'pending' END AS vector_source
    FROM (SELECT *, rec_id IN (SELECT rec_id FROM latest_changes) AS written FROM synced_rows) line
    LEFT JOIN (SELECT DISTINCT rec_id, embed_text, embedding FROM search_rows JOIN usable_vectors USING (rec_id)) kept
        ON kept.rec_id = line.rec_id AND kept.embed_text = line.embed_text
    LEFT JOIN (SELECT embed_text, arg_min(embedding, rec_id) AS embedding
               FROM search_rows JOIN usable_vectors USING (rec_id) GROUP BY embed_text) reused
        ON reused.embed_text = if(written, line.embed_text, NULL)
    LEFT JOIN feed_vectors fed ON fed.embed_text = if(written, line.embed_text, NULL)
)

synced_product_entries AS (
    SELECT product.*, old.rec_id AS previous_rec_id, coalesce(kept.embedding, fed.embedding) AS embedding,
           CASE WHEN kept.embedding IS NOT NULL THEN 'kept' WHEN fed.embedding IS NOT NULL THEN 'embedded'
                ELSE 'pending' END AS vector_source
    FROM (SELECT embed_text, min(COLUMNS(* EXCLUDE (embed_text, ps_product_id))),
                 min(ps_product_id) FILTER (trim(ps_product_id, ' ') <> '') AS ps_product_id
          FROM synced_rows GROUP BY embed_text) product
    LEFT JOIN products old ON old.embed_text = product.embed_text
    LEFT JOIN usable_vectors kept ON kept.rec_id = old.rec_id
    LEFT JOIN feed_vectors fed ON fed.embed_text = product.embed_text
)

style_keys AS (
    SELECT DISTINCT vendor_name, vendor_style FROM search_rows
    WHERE vendor_name IS NOT NULL AND vendor_style IS NOT NULL
)

style_votes AS (
    SELECT vendor_name, vendor_style, count(*) AS cluster_count, sum(n)::BIGINT AS voters, max(n) AS votes,
           first(ps_product_id ORDER BY n DESC, ps_product_id) AS main_label
    FROM (SELECT vendor_name, vendor_style, ps_product_id, count(*) AS n FROM labelled_rows GROUP BY ALL)
    WHERE vendor_name IS NOT NULL AND vendor_style IS NOT NULL
    GROUP BY vendor_name, vendor_style
)

suffix_pairs AS (
    SELECT vendor_name, a.vendor_style AS root_style, b.vendor_style AS variant_style,
           substr(b.vendor_style, length(a.vendor_style) + 1) AS suffix
    FROM style_keys a JOIN style_keys b USING (vendor_name)
    WHERE length(a.vendor_style) >= 4 AND a.vendor_style <> b.vendor_style
      AND starts_with(b.vendor_style, a.vendor_style)
)

-- DuckDB counts edits in bytes, so each character of a pair is first replaced by a one-byte code.
edit_pairs AS (
    SELECT vendor_name, style_a, style_b,
           levenshtein(translate(style_a, letters, codes), translate(style_b, letters, codes))::INT AS edit_distance
    FROM (
        SELECT vendor_name, a.vendor_style AS style_a, b.vendor_style AS style_b,
               array_to_string(list_distinct(string_split(style_a || style_b, '')), '') AS letters,
               array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS codes
        FROM style_keys a JOIN style_keys b USING (vendor_name) WHERE a.vendor_style < b.vendor_style
    )
    WHERE edit_distance <= 2
)

block_members AS (
    SELECT DISTINCT department_num, class_num, embed_text FROM search_rows
    WHERE department_num IS NOT NULL AND class_num IS NOT NULL
)

block_neighbours AS (
    SELECT DISTINCT a.embed_text, b.embed_text AS neighbour_text
    FROM block_members a JOIN block_members b USING (department_num, class_num)
    WHERE a.embed_text <> b.embed_text
)

block_cosines AS (
    SELECT pair.*, b.rec_id AS neighbour_rec_id,
           round(list_cosine_similarity(x.embedding, y.embedding), 6) AS score
    FROM block_neighbours pair
    JOIN products a ON a.embed_text = pair.embed_text JOIN usable_vectors x ON x.rec_id = a.rec_id
    JOIN products b ON b.embed_text = pair.neighbour_text JOIN usable_vectors y ON y.rec_id = b.rec_id
)

-- Links between products, in both directions.
links AS (
    SELECT a.embed_text, b.embed_text AS neighbour_text
    FROM products a JOIN products b USING (vendor_name)
    WHERE a.vendor_style = b.vendor_style OR a.product_description = b.product_description
       OR length(a.vendor_style) >= 4 AND starts_with(b.vendor_style, a.vendor_style)
       OR length(b.vendor_style) >= 4 AND starts_with(a.vendor_style, b.vendor_style)
)

-- Every product with the least text that links connect it to.
linked_products AS (
    WITH RECURSIVE reach(embed_text, origin) AS (
        SELECT embed_text, embed_text FROM products
        UNION
        SELECT neighbour_text, origin FROM reach JOIN links USING (embed_text) WHERE origin < neighbour_text
    )
    SELECT * FROM products JOIN (SELECT embed_text, min(origin) AS component FROM reach GROUP BY ALL) USING (embed_text)
)

variant_rows AS (
    SELECT 'full' AS index_variant, * FROM usable_lines
    UNION ALL BY NAME
    SELECT 'dedupe' AS index_variant, * FROM products
)

-- entry_no is the order that breaks ties.
entries AS MATERIALIZED (
    SELECT index_variant, rec_id, ps_product_id, embed_text, embedding,
           row_number() OVER (ORDER BY rec_id, embed_text, ps_product_id NULLS FIRST) AS entry_no,
           regexp_extract_all(lower(concat_ws(' ', vendor_name, vendor_style, product_description,
               department_description, class_name, category_name, buyer_name, text_country)),
               '[\p{L}\p{N}]+') AS tokens,
           [source_region, export_country, import_domestic, banner, department_num, class_num] AS filter_values
    FROM variant_rows LEFT JOIN usable_vectors USING (rec_id)
)

eligible AS (
    SELECT index_variant, ps_product_id, count(*) AS row_count, count(DISTINCT embed_text) AS cluster_texts,
           count(DISTINCT concat_ws('|', vendor_name, vendor_style)) AS cluster_vsns, cluster_vsns > 1 AS multi_vsn
    FROM variant_rows WHERE trim(ps_product_id, ' ') <> ''
    GROUP BY index_variant, ps_product_id HAVING cluster_texts > 1
)

samples AS (
    SELECT index_variant, population,
           (row_number() OVER (PARTITION BY index_variant, population
                               ORDER BY md5('42' || rec_id), rec_id, embed_text, ps_product_id))::INT AS sample_no,
           rec_id, ps_product_id, embed_text, cluster_texts
    FROM variant_rows JOIN eligible USING (index_variant, ps_product_id)
    JOIN (VALUES ('multi_text_clusters'), ('multi_vsn_clusters')) populations(population)
      ON multi_vsn OR population = 'multi_text_clusters'
    QUALIFY sample_no <= 200
)

sample_queries AS (
    SELECT DISTINCT ON (index_variant, population, sample_no)
           samples.*, tokens, embedding, 53 AS k, 53 AS depth,
           []::STRUCT(field_no INT, allowed VARCHAR[])[] AS conditions
    FROM samples JOIN entries USING (index_variant, rec_id, embed_text)
)

requests AS (
    SELECT request_id AS query_id, coalesce(top_k, 10) AS k, k + 50::BIGINT AS depth, query_cluster_id,
           if(index_variant = 'full', 'full', 'dedupe') AS index_variant,
           if(query_type = 'ANN', 'ANN', 'HYBRID') AS query_type,
           regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+') AS tokens,
           if(len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
              AND len([x FOR x IN embedding IF x <> 0]) > 0, embedding::DOUBLE[], NULL) AS embedding,
           coalesce([{
               field_no: list_position(['source_region', 'export_country', 'import_domestic', 'banner',
                                        'department_num', 'class_num'], c.field_name),
               allowed: [v FOR v IN c.allowed IF v <> '']
           } FOR c IN filters IF list_max(c.allowed) <> ''], []) AS conditions,
           len([c FOR c IN conditions IF c.field_no IS NULL]) > 0 AS rejected
    FROM search_requests
)

-- From here on, "queries" is defined by the statement.
vector_list AS (
    SELECT query_id, entry_no, round(list_cosine_similarity(q.embedding, e.embedding), 6) AS score,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, entry_no) AS place
    FROM queries q JOIN entries e USING (index_variant)
    WHERE query_type <> 'KEYWORD' AND q.embedding IS NOT NULL AND e.embedding IS NOT NULL
      AND len([c FOR c IN conditions IF list_contains(c.allowed, filter_values[c.field_no])]) = len(conditions)
    QUALIFY place <= depth
)

postings AS (
    SELECT index_variant, entry_no, token, count(*) AS tf, any_value(length) AS length,
           count(*) OVER (PARTITION BY index_variant, token) AS df
    FROM (SELECT index_variant, entry_no, len(tokens) AS length, unnest(tokens) AS token FROM entries)
    GROUP BY index_variant, entry_no, token
)

keyword_scores AS (
    SELECT query_id, entry_no,
           round(sum(ln(1 + (n - df + 0.5::DOUBLE) / (df + 0.5))
                     * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
    FROM (SELECT query_id, index_variant, unnest(list_distinct(tokens)) AS token
          FROM queries WHERE query_type <> 'ANN')
    JOIN postings USING (index_variant, token)
    JOIN (SELECT index_variant, count(*) AS n, avg(len(tokens)) AS mean_length FROM entries GROUP BY ALL)
    USING (index_variant)
    GROUP BY query_id, entry_no
)

keyword_list AS (
    SELECT query_id, entry_no, score, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, entry_no) AS place
    FROM keyword_scores JOIN queries USING (query_id) JOIN entries USING (entry_no)
    WHERE len([c FOR c IN conditions IF list_contains(c.allowed, filter_values[c.field_no])]) = len(conditions)
    QUALIFY place <= depth
)

ranked_hits AS (
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, entry_no))::INT AS hit_rank,
           rec_id, embed_text, score, ps_product_id
    FROM (
        SELECT query_id, k, entry_no, if(query_type = 'HYBRID', round(sum(1 / (60 + place)), 9), max(score)) AS score
        FROM (SELECT * FROM vector_list UNION ALL SELECT * FROM keyword_list) JOIN queries USING (query_id)
        GROUP BY query_id, query_type, k, entry_no
    ) JOIN entries USING (entry_no)
    QUALIFY hit_rank <= k
)

query_scores AS (
    SELECT q.index_variant, q.query_type, least(3, cluster_texts - 1) AS slots,
           coalesce(list_sum((list((h.ps_product_id IS NOT DISTINCT FROM q.ps_product_id)::INT ORDER BY hit_rank)
                              FILTER (h.embed_text <> q.embed_text))[1:3]), 0) AS matched,
           coalesce(bool_or(h.rec_id = q.rec_id), false) AS self_returned
    FROM queries q LEFT JOIN ranked_hits h USING (query_id)
    GROUP BY query_id, q.index_variant, q.query_type, cluster_texts
)

-- One row for each of the statement's "runs".
run_metrics AS (
    SELECT index_variant, query_type, count(slots) AS sampled,
           coalesce(floor(sum(matched * 6 // slots) * 10000 / (6 * sampled) + 0.5) / 10000, 0) AS precision_at_k,
           coalesce(floor(sum(matched) * 10000 / sum(slots) + 0.5) / 10000, 0) AS micro_precision_at_k,
           floor(count(*) FILTER (matched > 0) * 10000 / greatest(sampled, 1) + 0.5) / 10000 AS recall_at_k,
           count(*) FILTER (matched > 0) AS hits,
           coalesce(sum(matched), 0)::BIGINT AS matched_products,
           coalesce(sum(slots), 0)::BIGINT AS slots_available,
           count(*) FILTER (slots < 3) AS slots_capped_by_ground_truth,
           count(*) FILTER (NOT self_returned) AS self_not_returned
    FROM runs LEFT JOIN query_scores USING (index_variant, query_type)
    GROUP BY index_variant, query_type
)

id_directory AS (
    SELECT rec_id, embed_text, ps_product_id FROM search_rows
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY embed_text, ps_product_id NULLS FIRST) = 1
)

responses AS (
    SELECT DISTINCT ON (response_id) * FROM index_responses
)

logged_hits AS (
    SELECT *, embed_text IS NOT NULL
              AND row_number() OVER (PARTITION BY response_id, embed_text ORDER BY place) > 1 AS is_repeat
    FROM (SELECT response_id, generate_subscripts(hits, 1) AS place, unnest(hits).rec_id AS rec_id FROM responses)
    LEFT JOIN id_directory USING (rec_id)
)

-- Every response to a labelled line, scored at each k from 1 to 10.
response_scores AS (
    SELECT response_id, index_variant, query_type, k::INT AS k, siblings, self_returned,
           coalesce(len(verdicts[1:k]), 0)::INT AS returned,
           coalesce(list_sum(verdicts[1:k]), 0)::INT AS matched,
           coalesce(list_sum(distinct_verdicts[1:k]), 0)::INT AS distinct_matched,
           least(k, siblings)::INT AS slots
    FROM (
        SELECT response_id, index_variant, coalesce(query_type, 'ANN') AS query_type, texts - 1 AS siblings,
               coalesce(bool_or(h.rec_id = q.rec_id), false) AS self_returned,
               list((h.ps_product_id IS NOT DISTINCT FROM q.ps_product_id)::INT ORDER BY place)
                   FILTER (place > 0 AND h.embed_text IS DISTINCT FROM q.embed_text) AS verdicts,
               list((h.ps_product_id IS NOT DISTINCT FROM q.ps_product_id)::INT ORDER BY place)
                   FILTER (NOT is_repeat AND h.embed_text IS DISTINCT FROM q.embed_text) AS distinct_verdicts
        FROM responses JOIN id_directory q USING (rec_id) JOIN cluster_sizes USING (ps_product_id)
        LEFT JOIN logged_hits h USING (response_id)
        GROUP BY ALL
    ), range(1, 11) sizes(k)
)
