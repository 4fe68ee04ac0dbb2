-- Supplier products whose upper-cased code or display name mentions one of the comparison tokens,
-- with the matching tokens sorted.
WITH matched AS (
    SELECT *,
           list_sort(list_filter(['AGILE', 'OUTGOING', 'FLUX', 'VAR', 'FLEX'],
                                 lambda t: contains(upper(product_code), t)
                                           OR contains(upper(coalesce(display_name, '')), t))) AS matched_tokens
    FROM tariff_products
)
SELECT product_code, display_name, is_variable, is_prepay, is_business, available_from, available_to,
       retrieved_at, matched_tokens
FROM matched
WHERE len(matched_tokens) > 0
