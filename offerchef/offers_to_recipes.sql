-- The steps from offers to recipes, which the statements of the single queries build on.
WITH
offers AS (
    SELECT opco, offer_date, promotion_header_id,
           if(opco = 'RS', loyalty_card_hash, customer_public_hash) AS customer_hash,
           material_number, received_at
    FROM personal_offers
),
names AS (
    SELECT opco, ltrim(article_number, '0') AS material_number, article_ft
    FROM articles
    WHERE ltrim(article_number, '0') <> ''
),
departments AS (
    SELECT opco, ltrim(article_number, '0') AS material_number, department,
           coalesce(CASE opco
               WHEN 'GR' THEN regexp_full_match(department, 'GS(0[1-689]|1[0-7]|4[1456])')
               ELSE regexp_full_match(department, 'S(0[1-689]|1[0-7]|4[1456])')
           END, false) AS is_food
    FROM article_hierarchy
    WHERE ltrim(article_number, '0') <> ''
),
matches AS (
    SELECT *, is_food OR opco <> 'RS' AS is_listed
    FROM offers
    JOIN departments USING (opco, material_number)
    JOIN names USING (opco, material_number)
),
printed_names AS (
    SELECT article_ft,
           mark || coalesce(array_to_string([
               CASE WHEN c IN ('\', mark) THEN '\' || c
                    WHEN regexp_matches(c, '[\pL\pM\pN\pP\pS ]') THEN c
                    WHEN c = chr(9) THEN '\t'
                    WHEN c = chr(10) THEN '\n'
                    WHEN c = chr(13) THEN '\r'
                    WHEN unicode(c) < 256 THEN printf('\x%02x', unicode(c))
                    WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                    ELSE printf('\U%08x', unicode(c))
               END FOR c IN regexp_extract_all(article_ft, '(?s).')
           ], ''), '') || mark AS printed
    FROM (
        SELECT DISTINCT article_ft,
               if(contains(article_ft, '''') AND NOT contains(article_ft, '"'), '"', '''') AS mark
        FROM names
    )
),
lists AS (
    SELECT opco, offer_date, customer_hash,
           count(is_listed) AS n_items,
           count(is_listed) - count(article_ft) AS n_unnamed,
           coalesce(string_agg(coalesce(article_ft, 'None'), ' | ' ORDER BY article_ft NULLS FIRST)
                    FILTER (is_listed), '') AS items,
           coalesce(string_agg(coalesce(printed, 'None'), ', ' ORDER BY article_ft NULLS FIRST)
                    FILTER (is_listed), '') AS printed_items
    FROM (SELECT DISTINCT opco, offer_date, customer_hash FROM offers)
    LEFT JOIN (SELECT * FROM matches WHERE is_listed) USING (opco, offer_date, customer_hash)
    LEFT JOIN printed_names USING (article_ft)
    GROUP BY opco, offer_date, customer_hash
),
recipes AS (
    SELECT opco, offer_date, customer_hash, n_items, printed_items, system_message,
           replace(replace(prompt_template, '{extra}', '2'),
                   '{articles}', '[' || printed_items || ']') AS prompt,
           'recipe:' || md5(prompt) AS recipe
    FROM lists
    JOIN opco_settings USING (opco)
),
basket_members AS (
    SELECT DISTINCT opco, offer_date, customer_hash, material_number
    FROM matches
    WHERE is_food AND customer_hash IS NOT NULL
),
baskets AS (
    SELECT opco, list(material_number ORDER BY material_number) AS materials
    FROM basket_members
    GROUP BY opco, offer_date, customer_hash
),
replies AS (
    SELECT DISTINCT * EXCLUDE (r_id), r_id AS c_id,
           outcome = 'ok' AND coalesce(recipe, '') <> '' AS is_usable
    FROM model_replies
),
publications AS (
    SELECT *, make_timestamp(epoch_us(published_at))::DATE AS offer_date
    FROM past_recipes
),
ingredients AS (
    SELECT DISTINCT opco, customer_hash, published_at, offer_date,
           upper(trim(split_part(ltrim(line, ' ')[3:], ':', 1), ' ' || chr(13))) AS ingredient
    FROM (SELECT *, unnest(string_split(recipe, chr(10))) AS line FROM publications)
    WHERE ltrim(line, ' ')[:2] IN ('- ', '* ') AND ingredient <> ''
),
file_lines AS (
    SELECT *,
           regexp_full_match(line, '("[^"]*"|[^",]*)(,("[^"]*"|[^",]*))*') AS is_well_formed,
           CASE WHEN is_well_formed AND line <> '' THEN [
               trim(field, '"') FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^",]*),', 1)
           ] END AS fields
    FROM (
        SELECT *, if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) AS line
        FROM (
            SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header
            FROM offer_file_lines
        )
    )
),
offer_files AS (
    SELECT *,
           CASE WHEN NOT coalesce(opco IN ('RS', 'GR') AND year(offer_date) > 0 AND ends_with(
                    file_path,
                    '/' || opco || '/PersonalOffers/' || strftime(offer_date, '%Y-%m-%d')
                    || '/offer_allocations_' || opco || strftime(offer_date, '_%Y%m%d.csv')
                ), false) THEN 'bad_path'
                WHEN list_sort([
                    title FOR title IN titles
                    IF title IN (customer_title, 'material_number', 'promotion_header_id')
                ]) IS DISTINCT FROM [customer_title, 'material_number', 'promotion_header_id']
                THEN 'bad_header'
           END AS refusal
    FROM (
        SELECT file_path, [lower(field) FOR field IN fields] AS titles,
               string_split(file_path, '/')[-4] AS opco,
               try_cast(string_split(file_path, '/')[-2] AS DATE) AS offer_date,
               if(opco = 'RS', 'loyalty_card_hash', 'customer_public_hash') AS customer_title
        FROM file_lines
        WHERE is_header
    )
),
delivered_offers AS (
    SELECT file_path, line_no, opco, offer_date,
           nullif(fields[list_position(titles, 'promotion_header_id')], '') AS promotion_header_id,
           nullif(fields[list_position(titles, customer_title)], '') AS customer_hash,
           nullif(fields[list_position(titles, 'material_number')], '') AS material_number
    FROM file_lines
    JOIN offer_files USING (file_path)
    WHERE refusal IS NULL AND NOT is_header AND fields IS NOT NULL
)
