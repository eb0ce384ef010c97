SELECT * FROM enrollments WHERE enddate >= TIMESTAMP '2016-06-28'
