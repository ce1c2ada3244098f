-- Weight class of every distinct entry from sex, bodyweight and age (missing as 0);
-- junior classes for 0 < age < 23; closed above; other sexes and bodyweight <= 0 give null.
SELECT DISTINCT row_id,
  CASE WHEN coalesce(BodyweightKg, 0e0) <= 0 THEN NULL
       WHEN Sex = 'M' THEN CASE
         WHEN coalesce(Age, 0e0) > 0 AND coalesce(Age, 0e0) < 23 AND BodyweightKg <= 53 THEN '53kg'
         WHEN BodyweightKg <= 59 THEN '59kg' WHEN BodyweightKg <= 66 THEN '66kg' WHEN BodyweightKg <= 74 THEN '74kg'
         WHEN BodyweightKg <= 83 THEN '83kg' WHEN BodyweightKg <= 93 THEN '93kg' WHEN BodyweightKg <= 105 THEN '105kg'
         WHEN BodyweightKg <= 120 THEN '120kg' ELSE '120kg+' END
       WHEN Sex = 'F' THEN CASE
         WHEN coalesce(Age, 0e0) > 0 AND coalesce(Age, 0e0) < 23 AND BodyweightKg <= 43 THEN '43kg'
         WHEN BodyweightKg <= 47 THEN '47kg' WHEN BodyweightKg <= 52 THEN '52kg' WHEN BodyweightKg <= 57 THEN '57kg'
         WHEN BodyweightKg <= 63 THEN '63kg' WHEN BodyweightKg <= 69 THEN '69kg' WHEN BodyweightKg <= 76 THEN '76kg'
         WHEN BodyweightKg <= 84 THEN '84kg' ELSE '84kg+' END
  END AS weight_class
FROM meet_entries
