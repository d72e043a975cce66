-- uses: phases_by_time_of_day
SELECT CASE phase WHEN 'resting' THEN 'Resting' WHEN 'sleeping' THEN 'Sleeping'
                  WHEN 'activity' THEN 'Intensity' WHEN 'all_states' THEN 'AllStates' END AS folder,
       * EXCLUDE (phase)
FROM phases_by_time_of_day
