-- Every ordered pair of departments that have roles.
SELECT one.department, other.department AS other_department,
    len(list_intersect(one.role, other.role)) AS shared_names,
    shared_names / len(list_distinct(one.role || other.role)) AS similarity,
    (SELECT count(*) FROM profile
     WHERE profile.department = other.department AND list_has_all(names, one.role)) AS outside_members
FROM department_role AS one
JOIN department_role AS other ON one.department <> other.department
