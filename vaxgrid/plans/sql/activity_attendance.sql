WITH {attendance}
SELECT * FROM attendance
