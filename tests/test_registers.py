"""Customer merging, dealer statements and the staff register."""

from __future__ import annotations

from merchflow.plans import dealers, masterdata, staff
from merchflow.sources.tables import Tables


def test_merged_customers_follow_chains(spark):
    # Contacts made up for the test: 9-5 by email, 5-7 by phone; 2 and 3 share nothing that counts.
    rows = [(9, " A@x.test", "111"), (5, "a@X.test ", "+84 90 123 4567"), (7, "b@x.test", "0901-234-567"),
            (2, None, "n/a"), (3, " ", None), (3, " ", None), (4, "c@x.test", "")]
    got = masterdata.merged_customers(spark.createDataFrame(rows, "customer_id long, email string, phone_number string"))
    assert {tuple(r) for r in got.collect()} == {(9, 5, 3), (5, 5, 3), (7, 5, 3), (2, 2, 1), (3, 3, 1), (4, 4, 1)}
    assert got.count() == 6


def test_merged_customers_match_a_plain_search(spark, odd_dir):
    customers = Tables(spark, odd_dir).customers
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    seen: dict[tuple, int] = {}
    for r in customers.select("customer_id", "email", "phone_number").collect():
        digits = "".join(c for c in r.phone_number or "" if c in "0123456789")
        digits = "0" + digits[2:] if digits.startswith("84") else digits
        find(r.customer_id)
        for mark in (("email", (r.email or "").strip().lower()), ("phone", digits)):
            if mark[1]:
                a, b = find(r.customer_id), find(seen.setdefault(mark, r.customer_id))
                root[max(a, b)] = min(a, b)
    got = {r.customer_id: r.master_id for r in masterdata.merged_customers(customers).collect()}
    assert got == {c: find(c) for c in root}


def test_statements_carry_over(spark, mid_dir):
    """Statements follow each other without a gap and end at the dealer's closing debt."""
    t = Tables(spark, mid_dir)
    opening = {r.dealer_id: r.debt_amount for r in t.dealers.collect()}
    rows = dealers.monthly_statements(t.dealers, t.debt_transactions).orderBy("dealer_id", "month").collect()
    assert rows
    for r in rows:
        assert r.opening_debt == opening[r.dealer_id]
        assert r.opening_debt + r.invoiced + r.charged - r.received == r.closing_debt
        opening[r.dealer_id] = r.closing_debt
    closing = {r.dealer_id: r.debt_amount for r in dealers.closing_debt(t.dealers, t.debt_transactions).collect()}
    assert closing == opening


def test_last_logins_and_register_changes(spark, mid_dir, tmp_path):
    staff.audit_sessions(spark, mid_dir, str(tmp_path))
    last = {r.user_id: r.last_login_at for r in spark.read.parquet(f"{tmp_path}/last_logins").collect()}
    logins = [(r.user_id, r.event_at) for r in Tables(spark, mid_dir).staff_events.where("event = 'login'").collect()]
    assert last == {u: max(at for v, at in logins if v == u) for u, _ in logins}
    users = Tables(spark, mid_dir).users.collect()
    first, latest = min(r.snapshot_on for r in users), max(r.snapshot_on for r in users)
    before = {r.user_id: (r.role, r.status) for r in users if r.snapshot_on == first}
    after = {r.user_id: (r.role, r.status) for r in users if r.snapshot_on == latest}
    changed = {u for u in before.keys() | after.keys() if before.get(u) != after.get(u)}
    assert {r.subject_user_id for r in staff.audit_user_changes(spark, mid_dir).collect()} == changed
