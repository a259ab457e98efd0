-- The records in the answer for each requested vehicle.
-- uses: run_settings, vehicle_answers, unwrap_complaint_responses
FROM vehicle_answers
SEMI JOIN run_settings USING (make, model, model_year)
JOIN unwrap_complaint_responses USING (response_id)
