SELECT credit_card_id, disposition_id, credit_card_type, day AS date_of_issue
FROM current_cards AS cards (credit_card_id, disposition_id, credit_card_type)
