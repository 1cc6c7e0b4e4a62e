-- Staff in the role 'Senior Librarian' (case and trailing blanks ignored).
SELECT id, fullname, email, phonenumber, workschedule
FROM librarian
WHERE lower(rtrim(role)) = lower(rtrim('Senior Librarian'))
