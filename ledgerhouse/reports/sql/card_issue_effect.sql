WITH spending AS (
    SELECT
        account_id, day,
        if(operation = 'VYBER' AND coalesce(k_symbol, '') NOT IN ('SLUZBY', 'SANKC. UROK'), cents, 0) AS in_cash,
        if(operation = 'VYBER KARTOU', cents, 0) AS by_card
    FROM dated_postings
)
SELECT
    card_id, holder.account_id, card.type AS credit_card_type, card.day AS date_of_issue,
    coalesce(sum(in_cash) FILTER (spending.day - card.day BETWEEN -90 AND -1), 0)::DOUBLE AS cash_before,
    coalesce(sum(in_cash) FILTER (spending.day - card.day BETWEEN 0 AND 89), 0)::DOUBLE AS cash_after,
    coalesce(sum(by_card) FILTER (spending.day - card.day BETWEEN -90 AND -1), 0)::DOUBLE AS card_before,
    coalesce(sum(by_card) FILTER (spending.day - card.day BETWEEN 0 AND 89), 0)::DOUBLE AS card_after
FROM current_cards AS card
JOIN current_dispositions AS holder USING (disp_id)
LEFT JOIN spending USING (account_id)
WHERE card.day IS NOT NULL AND holder.account_id IS NOT NULL
GROUP BY ALL
