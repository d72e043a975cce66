-- uses: emfit_lines
SELECT subject_id, ts, hr_emfitqs, rr_emfitqs, act_emfitqs FROM emfit_lines WHERE ts IS NOT NULL
