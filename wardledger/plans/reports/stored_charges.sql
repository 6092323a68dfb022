-- uses: charge_holders
-- Each stored charge once.
SELECT DISTINCT * EXCLUDE (visit_id) FROM charge_holders
