-- The lane rows, each with its six rates as a list of numbers.
SELECT *,
       list_transform([rate_0, rate_1, rate_2, rate_3, rate_4, rate_5],
                      lambda rate_text: {{rate_value}}) AS rates
FROM lane_rates
