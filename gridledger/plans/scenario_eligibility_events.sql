-- Scenarios whose tariff pairing cannot be acted on: any status other than the two actionable ones.
SELECT scenario_name, eligibility_status, 'tariff_pairing_not_actionable' AS event_type, 'warning' AS severity
FROM tariff_scenarios
WHERE eligibility_status IS NULL OR eligibility_status NOT IN ('eligible', 'historical_only')
