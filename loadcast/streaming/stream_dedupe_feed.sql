SELECT DISTINCT * FROM enrollments WHERE complete = 0
