-- Every availability row of the doctor with the smallest id among availability rows.
SELECT * FROM doctor_availability
WHERE doctor_id = (SELECT MIN(doctor_id) FROM doctor_availability)
