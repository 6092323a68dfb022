-- The stored staff by folded name.
SELECT staff_id, lower(rtrim(staff_name, ' ')) AS name FROM stored_staffs
