"""Organisation chart: rosters under a head, workloads and reporting-line totals.

Tables: ``employees(employeeid, name, managerid, departmentid, roleid)`` (managers
form a forest stored as parent pointers), ``departments``, ``roles``,
``projects(projectname, departmentid)`` (no key; projects belong to departments)
and ``tasks(taskid, taskname, assignedto)``.

Walks over the reporting lines use the path-doubling operators of
:mod:`tabula.operators.hierarchy` (report counts at all depths come from subtree
sizes, not from listing every employee-manager pair): about ``log2(depth)`` rounds written to reliable storage, with no
recursion depth or row limit. Project and task lists are reduced to one row per
department and per assignee *before* they meet the employees, so no employee is
paired with every task of its department.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions import distinct_count_of_set, sorted_distinct_list, text_order
from tabula.operators import ancestor_pairs, chain_depths, direct_report_counts, subtree_members, subtree_sizes
from tabula.sources import Source, open_tables

ROSTER_COLUMNS = [
    "employeeid",
    "employeename",
    "managerid",
    "departmentname",
    "rolename",
    "projectnames",
    "tasknames",
]

# --------------------------------------------------------------------------- building blocks


def department_projects(projects: DataFrame, collation: str | None = None) -> DataFrame:
    """Per department: its distinct project names as a sorted list, and how many."""
    return (
        projects.where(F.col("departmentid").isNotNull())
        .groupBy("departmentid")
        .agg(
            sorted_distinct_list("projectname", collation=collation).alias("projectnames"),
            distinct_count_of_set("projectname").alias("project_count"),
        )
    )


def assignee_tasks(tasks: DataFrame, collation: str | None = None) -> DataFrame:
    """Per assignee (NULL included): task count and the sorted distinct task names.

    Task keys are unique, so counting rows counts distinct tasks.
    """
    names = tasks.groupBy("assignedto", "taskname").agg(F.count("taskid").alias("tasks"))
    return names.groupBy("assignedto").agg(
        F.sum("tasks").alias("totaltasks"),
        sorted_distinct_list("taskname", collation=collation).alias("tasknames"),
    )


def roster_details(
    members: DataFrame,
    departments: DataFrame,
    roles: DataFrame,
    projects: DataFrame,
    tasks: DataFrame,
    *,
    narrow_tasks: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """Enrich employee rows with department and role names and the project and task lists.

    Every lookup is a left join on a key, so nothing is dropped and a missing or NULL
    id gives NULL. With ``narrow_tasks`` the tasks are first cut to the members'
    keys (a semi join), which pays off when the members are few. ``collation`` orders
    the lists (code point order by default).
    """
    depts = departments.select("departmentid", "departmentname")
    role_names = roles.select("roleid", "rolename")
    if narrow_tasks:
        keys = members.select(F.col("employeeid").alias("assignedto"))
        tasks = tasks.join(keys, "assignedto", "left_semi")
    per_assignee = assignee_tasks(tasks.where(F.col("assignedto").isNotNull()), collation)
    lists = department_projects(projects, collation).select("departmentid", "projectnames")
    return (
        members.join(depts, "departmentid", "left")
        .join(role_names, "roleid", "left")
        .join(lists, "departmentid", "left")
        .join(per_assignee, members["employeeid"] == per_assignee["assignedto"], "left")
        .withColumnRenamed("name", "employeename")
        .withColumn("totaltasks", F.coalesce("totaltasks", F.lit(0)).cast("bigint"))
    )


def subtree_rows(employees: DataFrame, root_id: int) -> DataFrame:
    """The employees rows of ``root_id`` and everyone below it."""
    ids = subtree_members(employees, root_id)
    return employees.join(ids, "employeeid", "left_semi")


def all_depth_report_counts(employees: DataFrame) -> DataFrame:
    """``(employeeid, totalsubordinates)``: employees below each employee at any depth.

    Computed from subtree sizes over the whole table, so every tree counts and reports
    of any role count for all managers above them.
    """
    sizes = subtree_sizes(employees)
    return sizes.select("employeeid", (F.col("size") - 1).alias("totalsubordinates"))


def manager_descendant_counts(employees: DataFrame, role_id: int = 1) -> DataFrame:
    """``(employeeid, totalsubordinates)`` for employees of ``role_id`` with reports."""
    holders = employees.where(F.col("roleid") == role_id).select("employeeid")
    counts = all_depth_report_counts(employees).where(F.col("totalsubordinates") > 0)
    return counts.join(holders, "employeeid", "left_semi")


# --------------------------------------------------------------------------- reports


def org_roster(
    spark: SparkSession, source: Source, root_id: int = 1, collation: str | None = None
) -> DataFrame:
    """The head ``root_id`` and everyone below it, with department, role, the
    department's projects and the employee's own tasks; ordered by name (code point
    order, or ``collation`` for names and lists)."""
    t = open_tables(spark, source)
    members = subtree_rows(t["employees"], root_id)
    details = roster_details(
        members, t["departments"], t["roles"], t["projects"], t["tasks"], collation=collation
    )
    return details.orderBy(text_order("employeename", collation), "employeeid").select(*ROSTER_COLUMNS)


def org_workload(
    spark: SparkSession, source: Source, root_id: int = 1, collation: str | None = None
) -> DataFrame:
    """The roster of ``root_id`` with each member's task count and direct-report count."""
    t = open_tables(spark, source)
    employees = t["employees"]
    members = subtree_rows(employees, root_id)
    direct = direct_report_counts(employees, name="totalsubordinates").withColumnRenamed("managerid", "_manager")
    details = roster_details(
        members, t["departments"], t["roles"], t["projects"], t["tasks"], collation=collation
    )
    return (
        details.join(direct, details["employeeid"] == direct["_manager"], "left")
        .withColumn("totalsubordinates", F.coalesce("totalsubordinates", F.lit(0)).cast("bigint"))
        .orderBy(text_order("employeename", collation), "employeeid")
        .select(*ROSTER_COLUMNS, "totaltasks", "totalsubordinates")
    )


def managers_with_reports(
    spark: SparkSession, source: Source, role_id: int = 1, collation: str | None = None
) -> DataFrame:
    """Employees of ``role_id`` with at least one report, with the number of reports at
    all depths and their roster details; ordered by employee key."""
    t = open_tables(spark, source)
    employees = t["employees"]
    counts = manager_descendant_counts(employees, role_id)
    members = employees.join(counts, "employeeid")
    details = roster_details(
        members, t["departments"], t["roles"], t["projects"], t["tasks"], narrow_tasks=True, collation=collation
    )
    return details.orderBy("employeeid").select(*ROSTER_COLUMNS, "totalsubordinates")


def employee_project_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Every employee with the sorted distinct projects of its department, and how many."""
    t = open_tables(spark, source)
    lists = department_projects(t["projects"])
    return t["employees"].join(lists, "departmentid", "left").select(
        "employeeid", "projectnames", F.coalesce("project_count", F.lit(0)).cast("bigint").alias("project_count")
    )


def employee_task_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Every employee with its task count and sorted distinct task names."""
    t = open_tables(spark, source)
    per_assignee = assignee_tasks(t["tasks"].where(F.col("assignedto").isNotNull()))
    employees = t["employees"].select("employeeid")
    return employees.join(per_assignee, employees["employeeid"] == per_assignee["assignedto"], "left").select(
        "employeeid", F.coalesce("totaltasks", F.lit(0)).cast("bigint").alias("totaltasks"), "tasknames"
    )


def subordinate_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Every employee with its direct reports and its reports at any depth (0 when none)."""
    employees = open_tables(spark, source)["employees"]
    direct = direct_report_counts(employees, name="directreports").withColumnRenamed("managerid", "_manager")
    total = all_depth_report_counts(employees)
    return (
        total.join(direct, total["employeeid"] == direct["_manager"], "left")
        .select(
            "employeeid",
            F.coalesce("directreports", F.lit(0)).cast("bigint").alias("directreports"),
            F.col("totalsubordinates").cast("bigint").alias("totalsubordinates"),
        )
    )


def subtree(spark: SparkSession, source: Source, root_id: int = 1) -> DataFrame:
    """The stored rows of ``root_id`` and every employee below it."""
    employees = open_tables(spark, source)["employees"]
    return subtree_rows(employees, root_id).select("employeeid", "name", "managerid", "departmentid", "roleid")


def transitive_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Every (employee, manager at any level above it) pair."""
    employees = open_tables(spark, source)["employees"]
    return ancestor_pairs(employees).select(F.col("node").alias("employeeid"), F.col("ancestor").alias("ancestorid"))


def direct_report_count(spark: SparkSession, source: Source) -> DataFrame:
    """Per manager id in use, how many employees report to it directly."""
    employees = open_tables(spark, source)["employees"]
    return direct_report_counts(employees)


def descendant_count(spark: SparkSession, source: Source, role_id: int = 1) -> DataFrame:
    """Per employee of ``role_id`` with reports: distinct employees below it at any depth."""
    employees = open_tables(spark, source)["employees"]
    return manager_descendant_counts(employees, role_id)


def reporting_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Every employee with the number of managers above it and the id at the top of
    its chain: the last manager reached (a head, or an id naming no employee), or the
    employee itself when it has no manager. Pointer jumping, no ancestor pairs."""
    employees = open_tables(spark, source)["employees"]
    depths = chain_depths(employees)
    return depths.select("employeeid", F.col("levels").alias("levels_above"), F.col("top").alias("top_id"))


# --------------------------------------------------------------------------- single operators over the chart


def group_by_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Headcount per (department, role) pair; NULLs are groups of their own."""
    employees = open_tables(spark, source)["employees"]
    return employees.groupBy("departmentid", "roleid").agg(F.count(F.lit(1)).alias("headcount"))


def left_join_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Every employee with its department and role names, NULL when unmatched."""
    t = open_tables(spark, source)
    return (
        t["employees"]
        .join(t["departments"], "departmentid", "left")
        .join(t["roles"], "roleid", "left")
        .select("employeeid", "departmentname", "rolename")
    )


def left_join_children(spark: SparkSession, source: Source) -> DataFrame:
    """Every department with its project rows and distinct project names (0 when none)."""
    t = open_tables(spark, source)
    per_dept = (
        t["projects"]
        .where(F.col("departmentid").isNotNull())
        .groupBy("departmentid")
        .agg(F.count(F.lit(1)).alias("project_rows"), F.count_distinct("projectname").alias("distinct_projects"))
    )
    return t["departments"].join(per_dept, "departmentid", "left").select(
        "departmentid",
        "departmentname",
        F.coalesce("project_rows", F.lit(0)).cast("bigint").alias("project_rows"),
        F.coalesce("distinct_projects", F.lit(0)).cast("bigint").alias("distinct_projects"),
    )


def semi_join(spark: SparkSession, source: Source, role_id: int = 1) -> DataFrame:
    """Employees whose direct manager holds ``role_id``; each at most once."""
    employees = open_tables(spark, source)["employees"]
    holders = employees.where(F.col("roleid") == role_id).select(F.col("employeeid").alias("managerid"))
    return employees.join(holders, "managerid", "left_semi").select("employeeid", "managerid")


def distinct_string_list(spark: SparkSession, source: Source) -> DataFrame:
    """Per assignee (NULL included): sorted distinct task names joined with ', '."""
    tasks = open_tables(spark, source)["tasks"]
    names = tasks.select("assignedto", "taskname").distinct()
    return names.groupBy("assignedto").agg(sorted_distinct_list("taskname").alias("tasknames"))


def union_all(spark: SparkSession, source: Source) -> DataFrame:
    """Guests and employees as one list of people tagged with their source; nothing removed."""
    t = open_tables(spark, source)
    guests = t["guest"].select(F.col("id_customer").alias("person_id"), "name", F.lit("guest").alias("kind"))
    staff = t["employees"].select(F.col("employeeid").alias("person_id"), "name", F.lit("employee").alias("kind"))
    return guests.unionByName(staff)


# --------------------------------------------------------------------------- DuckDB statements of the same results

LISTS_SQL = """
proj AS (
  SELECT departmentid, string_agg(DISTINCT projectname, ', ' ORDER BY projectname) AS projectnames,
         count(DISTINCT projectname) AS project_count
  FROM projects WHERE departmentid IS NOT NULL GROUP BY departmentid
), task AS (
  SELECT assignedto, count(DISTINCT taskid) AS totaltasks,
         string_agg(DISTINCT taskname, ', ' ORDER BY taskname) AS tasknames
  FROM tasks WHERE assignedto IS NOT NULL GROUP BY assignedto
)
"""

DOWN_SQL = """
WITH RECURSIVE down(employeeid) AS (
  SELECT employeeid FROM employees WHERE employeeid = 1
  UNION ALL
  SELECT e.employeeid FROM employees e JOIN down d ON e.managerid = d.employeeid
),
"""

UP_SQL = """
WITH RECURSIVE up(employeeid, ancestorid) AS (
  SELECT employeeid, managerid FROM employees WHERE managerid IS NOT NULL
  UNION ALL
  SELECT u.employeeid, e.managerid FROM up u JOIN employees e ON e.employeeid = u.ancestorid
  WHERE e.managerid IS NOT NULL
),
"""

ROSTER_SELECT_SQL = """
SELECT e.employeeid, e.name AS employeename, e.managerid, d.departmentname, r.rolename,
       p.projectnames, t.tasknames
"""

ROSTER_JOINS_SQL = """
LEFT JOIN departments d ON d.departmentid = e.departmentid
LEFT JOIN roles r ON r.roleid = e.roleid
LEFT JOIN proj p ON p.departmentid = e.departmentid
LEFT JOIN task t ON t.assignedto = e.employeeid
"""

ORG_ROSTER_SQL = DOWN_SQL + LISTS_SQL + ROSTER_SELECT_SQL + """
FROM employees e JOIN down USING (employeeid)
""" + ROSTER_JOINS_SQL + "ORDER BY employeename, e.employeeid"

ORG_WORKLOAD_SQL = DOWN_SQL + LISTS_SQL + """
, direct AS (SELECT managerid, count(*) AS n FROM employees WHERE managerid IS NOT NULL GROUP BY managerid)
""" + ROSTER_SELECT_SQL + """
     , coalesce(t.totaltasks, 0) AS totaltasks, coalesce(x.n, 0) AS totalsubordinates
FROM employees e JOIN down USING (employeeid)
""" + ROSTER_JOINS_SQL + """
LEFT JOIN direct x ON x.managerid = e.employeeid
ORDER BY employeename, e.employeeid
"""

MANAGERS_WITH_REPORTS_SQL = UP_SQL + LISTS_SQL + """
, counts AS (
  SELECT ancestorid AS employeeid, count(DISTINCT employeeid) AS totalsubordinates FROM up
  WHERE ancestorid IN (SELECT employeeid FROM employees WHERE roleid = 1)
  GROUP BY ancestorid
)
""" + ROSTER_SELECT_SQL + """
     , c.totalsubordinates
FROM employees e JOIN counts c ON c.employeeid = e.employeeid
""" + ROSTER_JOINS_SQL + "ORDER BY e.employeeid"

EMPLOYEE_PROJECT_LISTS_SQL = "WITH " + LISTS_SQL + """
SELECT e.employeeid, p.projectnames, coalesce(p.project_count, 0) AS project_count
FROM employees e LEFT JOIN proj p ON p.departmentid = e.departmentid
"""

EMPLOYEE_TASK_SUMMARY_SQL = "WITH " + LISTS_SQL + """
SELECT e.employeeid, coalesce(t.totaltasks, 0) AS totaltasks, t.tasknames
FROM employees e LEFT JOIN task t ON t.assignedto = e.employeeid
"""

SUBORDINATE_TOTALS_SQL = UP_SQL + """
direct AS (SELECT managerid, count(*) AS n FROM employees WHERE managerid IS NOT NULL GROUP BY managerid),
total AS (SELECT ancestorid, count(DISTINCT employeeid) AS n FROM up GROUP BY ancestorid)
SELECT e.employeeid, coalesce(d.n, 0) AS directreports, coalesce(t.n, 0) AS totalsubordinates
FROM employees e LEFT JOIN direct d ON d.managerid = e.employeeid LEFT JOIN total t ON t.ancestorid = e.employeeid
"""

SUBTREE_SQL = DOWN_SQL.rstrip().rstrip(",") + """
SELECT e.employeeid, e.name, e.managerid, e.departmentid, e.roleid FROM employees e JOIN down USING (employeeid)
"""

TRANSITIVE_CLOSURE_SQL = UP_SQL.rstrip().rstrip(",") + """
SELECT DISTINCT employeeid, ancestorid FROM up
"""

DIRECT_REPORT_COUNT_SQL = """
SELECT managerid, count(*) AS direct_reports FROM employees WHERE managerid IS NOT NULL GROUP BY managerid
"""

DESCENDANT_COUNT_SQL = UP_SQL.rstrip().rstrip(",") + """
SELECT ancestorid AS employeeid, count(DISTINCT employeeid) AS totalsubordinates FROM up
WHERE ancestorid IN (SELECT employeeid FROM employees WHERE roleid = 1)
GROUP BY ancestorid
"""

REPORTING_DEPTH_SQL = """
WITH RECURSIVE up(employeeid, ancestorid, distance) AS (
  SELECT employeeid, managerid, 1 FROM employees WHERE managerid IS NOT NULL
  UNION ALL
  SELECT u.employeeid, e.managerid, u.distance + 1 FROM up u JOIN employees e ON e.employeeid = u.ancestorid
  WHERE e.managerid IS NOT NULL
), per AS (
  SELECT employeeid, count(*) AS levels_above, arg_max(ancestorid, distance) AS top_id FROM up GROUP BY employeeid
)
SELECT e.employeeid, coalesce(p.levels_above, 0) AS levels_above, coalesce(p.top_id, e.employeeid) AS top_id
FROM employees e LEFT JOIN per p ON p.employeeid = e.employeeid
"""

GROUP_BY_KEYS_SQL = "SELECT departmentid, roleid, count(*) AS headcount FROM employees GROUP BY departmentid, roleid"

LEFT_JOIN_LOOKUP_SQL = """
SELECT e.employeeid, d.departmentname, r.rolename
FROM employees e LEFT JOIN departments d ON d.departmentid = e.departmentid LEFT JOIN roles r ON r.roleid = e.roleid
"""

LEFT_JOIN_CHILDREN_SQL = """
SELECT d.departmentid, d.departmentname, count(p.departmentid) AS project_rows,
       count(DISTINCT p.projectname) AS distinct_projects
FROM departments d LEFT JOIN projects p ON p.departmentid = d.departmentid
GROUP BY d.departmentid, d.departmentname
"""

SEMI_JOIN_SQL = """
SELECT employeeid, managerid FROM employees
WHERE managerid IN (SELECT employeeid FROM employees WHERE roleid = 1)
"""

DISTINCT_STRING_LIST_SQL = """
SELECT assignedto, string_agg(DISTINCT taskname, ', ' ORDER BY taskname) AS tasknames FROM tasks GROUP BY assignedto
"""

UNION_ALL_SQL = """
SELECT id_customer AS person_id, name, 'guest' AS kind FROM guest
UNION ALL
SELECT employeeid AS person_id, name, 'employee' AS kind FROM employees
"""
