"""Datasets without reference SQL against straightforward Python recomputations of their definitions."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest

from stockflow.plans import cars, charging


def half_even(x: Decimal) -> int:
    return int(x.quantize(Decimal(1), ROUND_HALF_EVEN))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def stock(spark, folder):
    m = cars.car_fuel_monthly(spark, folder).toPandas()
    st = m[m.measure == "stock"].copy()
    st["period"] = pd.to_datetime(st.period)
    return st


def calendar_nets(frame):
    values = {(r.fuel_group, r.period): int(r.value) for r in frame.itertuples()}
    return {k: (v - values[(k[0], k[1] - pd.DateOffset(months=1))]
                if (k[0], k[1] - pd.DateOffset(months=1)) in values else None) for k, v in values.items()}


def test_ev_net_additions_ma3(spark, folder, stock):
    el = stock[stock.fuel_group == "El"]
    nets = calendar_nets(el)
    want = []
    for (g, p), n in sorted(nets.items(), key=lambda kv: kv[0][1]):
        window = [nets.get((g, p - pd.DateOffset(months=k))) for k in range(3)]
        ma = None if any(v is None for v in window) else half_even(Decimal(sum(window)) / 3)
        want.append((p.date(), int(el[el.period == p].value.iloc[0]), n, ma))
    got = [(r.period, r.stock, r.net, r.ma3) for r in cars.ev_net_additions_ma3(spark, folder).orderBy("period").collect()]
    assert got == want


def test_seasonal_profile(spark, folder, stock):
    nets = calendar_nets(stock[stock.fuel_group != "Øvrige drivmidler"])
    top = max(p.year for _, p in nets)
    want = set()
    for (g, p), n in nets.items():
        if p.year == top:
            want.add((g, p.month, "current", str(top), n))
        if p.year == top - 1:
            want.add((g, p.month, "previous", str(top - 1), n))
    for g in {k[0] for k in nets}:
        for month in range(1, 13):
            vals = [n for (f, p), n in nets.items() if f == g and p.month == month and top - 5 <= p.year <= top - 1]
            avg = None if not vals or any(v is None for v in vals) else half_even(Decimal(sum(vals)) / len(vals))
            want.add((g, month, "average", f"{top - 5}-{top - 1} (gennemsnit)", avg))
    assert {tuple(r) for r in cars.stock_change_seasonal_profile(spark, folder).collect()} == want


def test_charger_growth(spark, folder):
    monthly = charging.charger_outlets_monthly(spark, folder).toPandas()
    monthly["period"] = pd.to_datetime(monthly.period)
    d = {(r.charging_class, r.period): int(r.outlets) for r in monthly.itertuples()}

    def rate(v, e):
        return None if e in (None, 0) else round((v / e - 1) * 100, 9)

    want = set()
    for (c, p), v in d.items():
        p1, p12 = d.get((c, p - pd.DateOffset(months=1))), d.get((c, p - pd.DateOffset(months=12)))
        want.add((p.date(), c, v, None if p1 is None else v - p1, rate(v, p1), None if p12 is None else v - p12,
                  rate(v, p12)))
    got = {(r.period, r.charging_class, r.outlets, r.change_1m, None if r.growth_1m is None else round(r.growth_1m, 9),
            r.change_12m, None if r.growth_12m is None else round(r.growth_12m, 9))
           for r in charging.charger_growth(spark, folder).collect()}
    assert got == want


NUMBER_WORDS = ["nul", "en", "to", "tre", "fire", "fem", "seks", "syv", "otte", "ni", "ti", "elleve", "tolv"]


def test_months_below_prior_year(spark, folder, stock):
    nets = calendar_nets(stock[stock.fuel_group != "Øvrige drivmidler"])
    top = max(p.year for _, p in nets)
    want = {}
    for (g, p), n in nets.items():
        if p.year != top:
            continue
        before = nets.get((g, p - pd.DateOffset(years=1)))
        want[g] = want.get(g, 0) + int(n is not None and before is not None and n < before)
    got = {r.fuel_group: (r.months_below, r.months_below_word)
           for r in cars.car_months_below_prior_year(spark, folder).collect()}
    assert got == {g: (k, NUMBER_WORDS[k]) for g, k in want.items()}


def test_curve_tracking_gap(spark, folder):
    import math

    rows = cars.ev_net_additions_ma3(spark, folder).toPandas()
    kept = []
    for r in rows.itertuples():
        t = float(Decimal(r.period.year + (r.period.month - 1) / 12).quantize(Decimal("0.001"), ROUND_HALF_EVEN))
        if r.net is None or pd.isna(r.net) or t < 2023 or not 2022 <= r.period.year <= 2026:
            continue
        kept.append((r.period, t, int(r.net), round(2467 * math.exp(0.1713 * (t - 2022)))))
    got = cars.ev_curve_tracking(spark, folder).orderBy("period").collect()
    assert [(r.period, r.t, r.actual, r.curve) for r in got] == kept
    if kept:
        gap = (sum(k[2] for k in kept) / sum(k[3] for k in kept) - 1) * 100
        assert all(abs(r.gap_pct - gap) < 1e-9 for r in got)


def test_truck_change_since_previous(spark, folder):
    from stockflow.plans import trucks

    spliced = trucks.truck_stock_spliced(spark, folder).toPandas()
    tot = spliced[spliced.body_type == "TOTAL"]
    snaps = sorted(tot.snapshot.unique())
    got = {r.fuel_group: (r.latest_count, r.previous_count, r.change)
           for r in trucks.truck_change_since_previous(spark, folder).collect()}
    if len(snaps) < 2:
        assert got == {}
        return
    latest, previous = snaps[-1], snaps[-2]
    want = {}
    for g in set(tot[tot.snapshot.isin([latest, previous])].fuel_group.where(lambda s: s.notna(), None)):
        sel = tot.fuel_group.isna() if g is None else tot.fuel_group == g
        a = int(tot[sel & (tot.snapshot == latest)]["count"].sum())
        b = int(tot[sel & (tot.snapshot == previous)]["count"].sum())
        want[g] = (a, b, a - b)
    assert got == want


ABBR = ["jan", "feb", "mar", "apr", "maj", "jun", "jul", "aug", "sep", "okt", "nov", "dec"]


def test_rail_target_breaches(spark, folder):
    from stockflow.plans import rail

    series = rail.rail_punctuality_etl(spark, folder).toPandas()
    series = series[series.maaned.isin(ABBR)].copy()
    series["period"] = series.aar * 12 + series.maaned.map(ABBR.index)
    want = {}
    for op, rows in series.groupby("operator"):
        periods = sorted(rows.period.unique(), reverse=True)
        windows = {"last12": set(periods[:12]), "prior12": set(periods[12:24])}
        for (tog, name) in {(t, w) for t in rows.tog_type.unique() for w in windows}:
            sel = rows[(rows.tog_type == tog) & rows.period.isin(windows[name])]
            act = sel[sel.series == "actual"].groupby("period").pct.max()
            tgt = sel[sel.series == "target"].groupby("period").pct.max()
            both = pd.concat([act.rename("a"), tgt.rename("t")], axis=1)
            if both.a.notna().sum() == 0:
                continue
            want[(op, tog, name)] = (round(both.a.mean(), 9), None if both.t.notna().sum() == 0 else round(both.t.mean(), 9),
                                     int(((both.a < both.t) & both.a.notna() & both.t.notna()).sum()),
                                     int((both.a.notna() & both.t.isna()).sum()))
    got = {(r.operator, r.tog_type, r.window): (round(r.mean_actual, 9),
                                                None if r.mean_target is None else round(r.mean_target, 9),
                                                r.breaches, r.unknown)
           for r in rail.rail_target_breaches(spark, folder).collect()}
    assert got == want


def test_charger_avg_monthly_gain(spark, folder):
    monthly = charging.charger_outlets_monthly(spark, folder).toPandas()
    totals = monthly.groupby("period").outlets.sum()
    top = max(p.year for p in totals.index)
    year = totals[[p.year == top for p in totals.index]]
    got = charging.charger_avg_monthly_gain(spark, folder).collect()
    assert [(r.year, r.months, r.max_outlets, r.min_outlets) for r in got] == [
        (top, len(year), int(year.max()), int(year.min()))]
    assert abs(got[0].avg_gain - (year.max() - year.min()) / len(year)) < 1e-9


def share_half_even(part: int, whole: int):
    if whole == 0:
        return None
    return float((Decimal(1000 * part) / Decimal(whole)).quantize(Decimal(1), ROUND_HALF_EVEN) / 10)


def test_rail_compare_recent(spark, folder):
    from stockflow.plans import rail

    rel = rail.rail_reliability_etl(spark, folder).toPandas()
    act = rel[rel.series == "actual"]
    want = {}
    for op, rows in act.groupby("operator"):
        monthly = rows[rows.maaned.isin(ABBR)]
        n = max(monthly.aar * 12 + monthly.maaned.map(ABBR.index)) if len(monthly) else None
        for stock_type, sel in rows.groupby("stock_type"):
            def km(aar, maaned):
                hit = sel[(sel.aar == aar) & (sel.maaned == maaned)].km.dropna()
                return None if hit.empty else int(hit.max())
            y, m = divmod(n, 12)
            py, pm = divmod(n - 1, 12)
            want[(op, stock_type)] = (pd.Timestamp(y, m + 1, 1).date(), km(y, ABBR[m]), km(py, ABBR[pm]),
                                      km(y - 1, "aar_til_dato"))
    got = {(r.operator, r.stock_type): (r.latest_period, r.latest_km, r.previous_km, r.last_year_ytd_km)
           for r in rail.rail_compare_recent(spark, folder).collect()}
    assert got == want


def test_van_el_share_peak(spark, folder):
    from stockflow.plans import vans
    from stockflow.sources.tables import Landing

    land = Landing(spark, folder)
    flows = vans.van_flows(land.cube_cells, land.cube_labels).toPandas()
    want = set()
    for usage, rows in flows.groupby("usage"):
        shares = {}
        for period, sel in rows.groupby("period"):
            whole = int(sel.value.sum())
            if whole != 0:
                shares[period] = share_half_even(int(sel[sel.fuel_group == "El"].value.sum()), whole)
        best = max(shares.values())
        want |= {(usage, p, s) for p, s in shares.items() if s == best}
    got = {(r.usage, r.period, r.el_share) for r in vans.van_el_share_peak(spark, folder).collect()}
    assert got == want


BUS_OTHER = {"Benzin", "Gas", "PHEV", "Brint", "Ukendt"}


def test_bus_sales_year_plus_latest(spark, folder):
    from stockflow.plans import buses

    new = buses.bus_new_ingest(spark, folder).toPandas()
    new = new[new.usage != "Særlig anvendelse"]

    def group(raw):
        return "Øvrige drivmidler" if raw in BUS_OTHER else (raw if raw in ("Diesel", "El") else None)

    new = new.assign(g=new.fuel_raw.map(group))
    per = {}
    for r in new.itertuples():
        per[(r.quarter, r.g)] = per.get((r.quarter, r.g), 0) + int(r.count)
    q = max(k[0] for k in per)
    rows = {}
    for (quarter, g), v in per.items():
        key = ("year", quarter.year, g)
        rows[key] = rows.get(key, 0) + v
        if quarter == q:
            rows[("latest", q.year, g)] = rows.get(("latest", q.year, g), 0) + v
    rows = {k: v for k, v in rows.items() if v != 0}
    wholes = {}
    for (kind, year, _), v in rows.items():
        wholes[(kind, year)] = wholes.get((kind, year), 0) + v
    star = "" if (q.month - 1) // 3 == 3 else "*"

    def label(kind, year):
        if kind == "latest":
            return f"{(q.month - 1) // 3 + 1}. kvt {q.year}"
        return f"{year}{star if year == q.year else ''}"

    want = {(k, y, g): (label(k, y), v, share_half_even(v, wholes[(k, y)])) for (k, y, g), v in rows.items()}
    got = {(r.kind, r.year, r.fuel_group): (r.label, r.registrations, r.share)
           for r in buses.bus_sales_year_plus_latest(spark, folder).collect()}
    assert got == want


def test_stock_growth_between(spark, folder, stock):
    rows = stock[stock.fuel_group != "Drivmidler i alt"]
    base = max(p for p in rows.period if p.year == 2019)
    end = rows.period.max()
    at = {(r.fuel_group, r.period): int(r.value) for r in rows.itertuples()}
    want = {}
    for g in rows.fuel_group.unique():
        if (g, base) in at and (g, end) in at:
            want[g] = (at[(g, base)], at[(g, end)])
    want["I alt"] = (sum(v for (g, p), v in at.items() if p == base), sum(v for (g, p), v in at.items() if p == end))

    def pct(b, e):
        if b == 0:
            return None
        return float((Decimal(10000 * (e - b)) / Decimal(b)).quantize(Decimal(1), ROUND_HALF_EVEN) / 100)

    want = {g: (b, e, e - b, pct(b, e)) for g, (b, e) in want.items()}
    got = {r.fuel_group: (r.base_value, r.end_value, r.change, r.change_pct)
           for r in cars.stock_growth_between(spark, folder).collect()}
    assert got == want


def test_truck_ytd_change(spark, folder):
    from stockflow.plans import trucks

    spliced = trucks.truck_stock_spliced(spark, folder).toPandas()
    tot = spliced[(spliced.body_type == "TOTAL") & spliced.fuel_group.notna()]
    if tot.empty:
        assert trucks.truck_ytd_change(spark, folder).count() == 0
        return
    m = max(tot.snapshot).month
    level = {}
    for r in tot.sort_values("snapshot").itertuples():
        level[(r.fuel_group, r.snapshot.year, r.snapshot.month)] = int(r.count)
    want = {}
    for (g, y, month), v in level.items():
        if month == m and (g, y - 1, 12) in level:
            want[(g, y)] = (v, v - level[(g, y - 1, 12)])
    got = {(r.fuel_group, r.year): (r.level, r.change) for r in trucks.truck_ytd_change(spark, folder).collect()}
    assert got == want


def test_charger_share_year_ago(spark, folder):
    monthly = charging.charger_outlets_monthly(spark, folder).toPandas()
    monthly["period"] = pd.to_datetime(monthly.period)
    totals = monthly.groupby("period").outlets.sum()
    share = {(r.charging_class, r.period): (None if totals[r.period] == 0 else r.outlets * 100.0 / totals[r.period])
             for r in monthly.itertuples()}
    want = {}
    for (c, p), s in share.items():
        before = share.get((c, p - pd.DateOffset(months=12)), "absent")
        want[(p.date(), c)] = (s, None if before == "absent" else before)

    def r9(v):
        return None if v is None else round(v, 9)

    got = {(r.period, r.charging_class): (r9(r.share), r9(r.share_12m_ago))
           for r in charging.charger_share_year_ago(spark, folder).collect()}
    assert got == {k: (r9(a), r9(b)) for k, (a, b) in want.items()}


def test_ev_growth_curve_fit(spark, folder):
    import numpy as np

    rows = cars.ev_net_additions_ma3(spark, folder).toPandas()
    rows = rows[(pd.to_datetime(rows.period) >= "2022-01-01") & (rows.net > 0)]
    got = cars.ev_growth_curve_fit(spark, folder).collect()[0]
    assert got.months == len(rows)
    if len(rows) < 2:
        assert got.a is None and got.b is None and got.r2 is None
        return
    x = np.array([p.year + (p.month - 1) / 12 - 2022 for p in rows.period])
    y = np.log(rows.net.astype(float).to_numpy())
    b, ln_a = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    assert abs(got.b - b) < 1e-9 and abs(got.a - np.exp(ln_a)) < 1e-6 * np.exp(ln_a) and abs(got.r2 - r2) < 1e-9


def test_charger_class_pivot(spark, folder):
    monthly = charging.charger_outlets_monthly(spark, folder).toPandas()
    classes = ["Normallader", "Hurtiglader", "Lynlader", "Uoplyst"]
    want = {}
    for period, sel in monthly.groupby("period"):
        vals = {c: (int(sel[sel.charging_class == c].outlets.sum()) if (sel.charging_class == c).any() else None)
                for c in classes}
        want[period] = (*[vals[c] for c in classes], sum(v for v in vals.values() if v is not None))
    got = {r.period: (r.normallader, r.hurtiglader, r.lynlader, r.uoplyst, r.total)
           for r in charging.charger_class_pivot(spark, folder).collect()}
    assert got == want


def test_record_month_per_fuel(spark, folder):
    m = cars.car_fuel_monthly(spark, folder).toPandas()
    new = m[m.measure == "new"]
    want = {}
    for g, sel in new.groupby("fuel_group"):
        hi = sel.sort_values(["value", "period"], ascending=[False, True]).iloc[0]
        lo = sel.sort_values(["value", "period"], ascending=[True, True]).iloc[0]
        want[(g, "max")] = (hi.period, int(hi.value))
        want[(g, "min")] = (lo.period, int(lo.value))
    got = {(r.fuel_group, r.extreme): (r.period, r.registrations)
           for r in cars.record_month_per_fuel(spark, folder).collect()}
    assert got == want
