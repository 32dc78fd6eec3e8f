"""Shop funnel metrics: per shop session, page views, page-to-page moves,
carts and valid orders, under one of two site profiles.

Scale notes
-----------
* Every metric is an exact distinct count.  Instead of one
  ``count(DISTINCT ...)`` per metric (which plans an ``Expand`` that copies
  each row once per metric), each page view is exploded into at most four
  small ``(kind, id, flags)`` rows.  A first aggregation on
  ``(ds, session_id, shop_id, kind, id)`` removes repeats and ORs the flags;
  a second one on ``(ds, session_id, shop_id)`` sums flag bits.  Both have
  map-side partial aggregation, and the first is keyed by id, so a crawler
  session holding a large share of all rows is spread over many tasks.
* Valid orders need a join with active order codes.  The empty code is on
  almost every page view, so it never enters the shuffle join: it is matched
  through a broadcast list of dates on which the empty code is active (at
  most one row per date), and rows that cannot match get a unique,
  never-matching join key so they spread evenly instead of piling into one
  partition.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.page_types import page_type_int


@dataclass(frozen=True)
class PageProfile:
    """Page-type ids of one site version, grouped into page classes."""

    name: str
    default_ds: str
    home: frozenset
    ud: frozenset
    cls: frozenset
    detail: frozenset
    # Shop pages that belong to no class of their own.
    shop_extra: frozenset = field(default_factory=frozenset)
    # Extra targets that count for category-to-target moves.
    cls_target_extra: frozenset = field(default_factory=frozenset)

    @property
    def shop(self) -> frozenset:
        return self.home | self.ud | self.cls | self.shop_extra

    @property
    def any(self) -> frozenset:
        return self.shop | self.detail

    @property
    def cls_target(self) -> frozenset:
        return self.detail | self.cls_target_extra


# Page-type ids of the first site version (read on 2015 dates by default).
PROFILE_A = PageProfile(
    name="A", default_ds="2015-06-01",
    home=frozenset({16}), ud=frozenset({223, 224}), cls=frozenset({221, 222}),
    detail=frozenset({15, 123, 295}), shop_extra=frozenset({225}),
)
# Page-type ids of the second site version (read on 2016 dates by default).
PROFILE_B = PageProfile(
    name="B", default_ds="2016-06-01",
    home=frozenset({314}), ud=frozenset(), cls=frozenset({315, 316, 354, 355}),
    detail=frozenset({104, 107, 319, 272}), cls_target_extra=frozenset({354, 355}),
)
PROFILES = {"A": PROFILE_A, "B": PROFILE_B}

TRACKER_METRICS = ["hp_pv", "hp_2", "hp_dtl", "dtl_pv", "ud_pv", "ud_2", "ud_dtl",
                   "cls_pv", "cls_2", "cls_dtl"]
METRICS = ["hp_pv", "hp_2", "hp_dtl", "dtl_pv", "dtl_2", "ud_pv", "ud_2", "ud_dtl",
           "cls_pv", "cls_2", "cls_dtl", "cart_pv", "order_num", "vaild_order_num"]
SESSION_KEY = ["ds", "session_id", "shop_id"]
CHANNEL_COLUMNS = ["pltfm_id", "refer_page_id", "chanl_id"]
REPORT_COLUMNS = SESSION_KEY + METRICS + ["upt_time"] + CHANNEL_COLUMNS


def profile_of(profile: "str | PageProfile") -> PageProfile:
    return PROFILES[profile] if isinstance(profile, str) else profile


def in_set(c: Column, ids: frozenset) -> Column:
    return c.isin(sorted(ids)) if ids else F.lit(False)


def page_class(c: Column, profile: PageProfile) -> Column:
    """Class name of a page-type integer under a profile, or NULL."""
    return (F.when(in_set(c, profile.home), "HOME")
            .when(in_set(c, profile.ud), "UD")
            .when(in_set(c, profile.cls), "CLS")
            .when(in_set(c, profile.detail), "DETAIL")
            .when(in_set(c, profile.shop_extra), "SHOP"))


def classify_pages(traffic: DataFrame) -> DataFrame:
    """Add the three page types as INT and their classes under both profiles."""
    out = traffic.withColumns({
        "page_int": page_type_int("page_type_id"),
        "ref_int": page_type_int("ref_page_type_id"),
        "nav_int": page_type_int("nav_page_type_id"),
    })
    classes = {}
    for p in (PROFILE_A, PROFILE_B):
        suffix = p.name.lower()
        for kind in ("page", "ref", "nav"):
            classes[f"{kind}_class_{suffix}"] = page_class(F.col(f"{kind}_int"), p)
    return out.withColumns(classes)


def scope_traffic(traffic: DataFrame, profile: "str | PageProfile" = "A",
                  ds: "str | None | type(...)" = ...) -> DataFrame:
    """Page views of one date (``ds=None``: every date) in a real shop whose page,
    referrer or navigation type is a shop page of the profile.  Rows are
    returned unchanged, repeats kept.  ``ds`` defaults to the profile's date."""
    p = profile_of(profile)
    day = p.default_ds if ds is ... else ds
    cond = (F.col("shop_id").isNotNull() & (F.length("shop_id") > 0)
            & (in_set(page_type_int("page_type_id"), p.shop)
               | in_set(page_type_int("ref_page_type_id"), p.shop)
               | in_set(page_type_int("nav_page_type_id"), p.shop)))
    if day is not None:
        cond = (F.col("ds") == F.lit(day)) & cond
    return traffic.where(cond)


def blanks_to_null(df: DataFrame, cols=("tracker_id", "cart_page_track_id", "ordr_code")) -> DataFrame:
    """Empty ids become NULL so counts skip them; white space is kept."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def active_orders(orders: DataFrame, ds: "str | None" = None) -> DataFrame:
    """Distinct (ds, parnt_ordr_code) with ordr_activ_flg = 1; ``ds=None`` keeps every date."""
    cond = F.col("ordr_activ_flg") == 1
    if ds is not None:
        cond = cond & (F.col("ds") == F.lit(ds))
    return orders.where(cond).select("ds", "parnt_ordr_code").distinct()


def flag_valid_codes(df: DataFrame, active: DataFrame, code: str, out: str) -> DataFrame:
    """Add boolean ``out``: ``code`` equals an active parent code on the row's ds.

    Never multiplies rows (``active`` is distinct per (ds, code)).  The empty
    code is matched through a broadcast of the dates where it is active, which
    holds at most one row per date; other rows that cannot match are spread by a
    hash of their values, so no single join key collects them.
    """
    real = F.concat(F.lit("\u0001"), F.col(code))
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*df.columns).cast("string"))
    keyed = df.withColumn("_vkey", F.when(F.length(code) > 0, real).otherwise(spread))
    nonblank = (active.where(F.length("parnt_ordr_code") > 0)
                .select(F.col("ds").alias("_vds"),
                        F.concat(F.lit("\u0001"), F.col("parnt_ordr_code")).alias("_vkey2"),
                        F.lit(True).alias("_vhit")))
    blank_dates = (active.where(F.col("parnt_ordr_code") == "")
                   .select(F.col("ds").alias("_bds")).distinct()
                   .withColumn("_bhit", F.lit(True)))
    joined = (keyed
              .join(nonblank, (keyed["ds"] == nonblank["_vds"]) & (keyed["_vkey"] == nonblank["_vkey2"]), "left")
              .join(F.broadcast(blank_dates), F.col("ds") == F.col("_bds"), "left"))
    valid = F.coalesce(F.col("_vhit"), F.lit(False)) | (
        (F.col(code) == "") & F.coalesce(F.col("_bhit"), F.lit(False)))
    return joined.withColumn(out, valid).drop("_vkey", "_vds", "_vkey2", "_vhit", "_bds", "_bhit")


def tag_valid_orders(traffic: DataFrame, active: DataFrame) -> DataFrame:
    """Every traffic row once, plus ``valid_code`` = ordr_code when it is an
    active parent code on the same ds, else NULL."""
    flagged = flag_valid_codes(traffic, active, "ordr_code", "_valid")
    return flagged.withColumn("valid_code", F.when(F.col("_valid"), F.col("ordr_code"))).drop("_valid")


def _tracker_conditions(p: PageProfile, page: Column, ref: Column) -> dict[str, Column]:
    return {
        "hp_pv": in_set(page, p.home),
        "hp_2": in_set(ref, p.home) & in_set(page, p.any),
        "hp_dtl": in_set(ref, p.home) & in_set(page, p.detail),
        "dtl_pv": in_set(ref, p.shop) & in_set(page, p.detail),
        "ud_pv": in_set(page, p.ud),
        "ud_2": in_set(ref, p.ud) & in_set(page, p.any),
        "ud_dtl": in_set(ref, p.ud) & in_set(page, p.detail),
        "cls_pv": in_set(page, p.cls),
        "cls_2": in_set(ref, p.cls) & in_set(page, p.any),
        "cls_dtl": in_set(ref, p.cls) & in_set(page, p.cls_target),
    }


# Bit positions of the per-id flags carried between the two aggregations.
_BITS = {name: i for i, name in enumerate(TRACKER_METRICS + ["cart_pv", "order_num", "vaild_order_num"])}


def _mask(conds: dict[str, Column]) -> Column:
    total = F.lit(0)
    for name, cond in conds.items():
        total = total + F.when(F.coalesce(cond, F.lit(False)), F.lit(1 << _BITS[name])).otherwise(0)
    return total


def typed_traffic(traffic: DataFrame) -> DataFrame:
    """Traffic with the three page types read as integers once per row, so
    scoping and every metric condition reuse them instead of re-parsing."""
    return traffic.select(*SESSION_KEY, "tracker_id", "cart_page_track_id", "ordr_code",
                          page_type_int("page_type_id").alias("_page"),
                          page_type_int("ref_page_type_id").alias("_ref"),
                          page_type_int("nav_page_type_id").alias("_nav"))


def _kept(p: PageProfile, day) -> Column:
    cond = (F.col("shop_id").isNotNull() & (F.length("shop_id") > 0)
            & (in_set(F.col("_page"), p.shop) | in_set(F.col("_ref"), p.shop) | in_set(F.col("_nav"), p.shop)))
    if day is not None:
        cond = (F.col("ds") == F.lit(day)) & cond
    return F.coalesce(cond, F.lit(False))


def _items(p: PageProfile, wanted: list[str]) -> list[Column]:
    """The (kind, id, mask) items one kept row contributes under a profile."""
    page, ref = F.col("_page"), F.col("_ref")
    nav_shop = F.coalesce(in_set(F.col("_nav"), p.shop), F.lit(False))
    tag = F.lit(p.name).alias("profile")
    conds = {k: v for k, v in _tracker_conditions(p, page, ref).items() if k in wanted}
    items = [F.struct(tag, F.lit("s").alias("kind"), F.lit("").alias("id"), F.lit(0).alias("mask"))]
    if conds:
        tracker = F.nullif(F.col("tracker_id"), F.lit(""))
        items.append(F.struct(tag, F.lit("t").alias("kind"), tracker.alias("id"), _mask(conds).alias("mask")))
    if "cart_pv" in wanted:
        cart = F.when(nav_shop, F.nullif(F.col("cart_page_track_id"), F.lit("")))
        items.append(F.struct(tag, F.lit("c").alias("kind"), cart.alias("id"), F.lit(1 << _BITS["cart_pv"]).alias("mask")))
    if "order_num" in wanted or "vaild_order_num" in wanted:
        order = F.when(nav_shop, F.col("ordr_code"))
        order_mask = F.when(order != "", F.lit(1 << _BITS["order_num"])).otherwise(0)
        items.append(F.struct(tag, F.lit("o").alias("kind"), order.alias("id"), order_mask.alias("mask")))
    return items


def profile_session_metrics(traffic: DataFrame, active: "DataFrame | None", dates: "dict[str, str | None]",
                            metrics: "list[str] | None" = None) -> DataFrame:
    """Metrics per (profile, ds, session_id, shop_id) for several profiles in
    one pass over the traffic; ``dates`` maps a profile name to the date it
    reads (``None``: every date).  A session kept by two profiles gives one
    row per profile.  ``active`` holds distinct active (ds, parnt_ordr_code)
    and is needed only for ``vaild_order_num``.  Every group with a kept row
    appears, even when all its counts are 0; ``dtl_2`` and metrics a profile
    has no pages for are 0.
    """
    wanted = list(metrics or METRICS)
    days = set(dates.values())
    if None not in days:
        # An explicit date list reaches the scan, so a table partitioned by
        # ds only reads the profiles' dates.
        traffic = traffic.where(F.col("ds").isin(sorted(days)))
    typed = typed_traffic(traffic)
    per_profile = []
    keep_any = F.lit(False)
    for name, day in dates.items():
        p = profile_of(name)
        kept = _kept(p, day)
        keep_any = keep_any | kept
        per_profile.append(F.when(kept, F.array(*_items(p, wanted))).otherwise(F.array()))
    items = F.concat(*per_profile) if len(per_profile) > 1 else per_profile[0]
    key = ["profile", *SESSION_KEY]
    ids = (typed.where(keep_any)
           .select(*SESSION_KEY, F.explode(items).alias("it"))
           .select("it.profile", *SESSION_KEY, "it.kind", "it.id", "it.mask")
           .where(F.col("id").isNotNull()))
    per_id = ids.groupBy(*key, "kind", "id").agg(F.bit_or("mask").alias("mask"))

    if "vaild_order_num" in wanted:
        if active is None:
            raise ValueError("vaild_order_num needs the active orders")
        # Both branches filter on the item kind, which Catalyst pushes below
        # the first aggregation: each branch aggregates only its own items.
        is_order = F.col("kind") == "o"
        orders = flag_valid_codes(per_id.where(is_order), active, "id", "_valid")
        orders = orders.withColumn(
            "mask", F.col("mask") + F.when(F.col("_valid"), F.lit(1 << _BITS["vaild_order_num"])).otherwise(0)
        ).drop("_valid")
        per_id = per_id.where(~is_order).unionByName(orders)

    aggs = []
    for name in wanted:
        if name in _BITS:
            bit = F.shiftright(F.col("mask"), _BITS[name]).bitwiseAND(F.lit(1))
            aggs.append(F.sum(bit).cast("long").alias(name))
        else:
            aggs.append(F.lit(0).cast("long").alias(name))
    return per_id.groupBy(*key).agg(*aggs)


def session_metrics(kept: DataFrame, active: "DataFrame | None", profile: "str | PageProfile",
                    metrics: "list[str] | None" = None) -> DataFrame:
    """Metrics per (ds, session_id, shop_id) of rows already scoped to one
    profile (``scope_traffic``); see ``profile_session_metrics``."""
    p = profile_of(profile)
    return profile_session_metrics(kept, active, {p.name: None}, metrics).drop("profile")


def attach_channel(metrics: DataFrame, channels: DataFrame) -> DataFrame:
    """Inner join with every channel row of the same (session_id, shop_id):
    repeated channel rows fan out, sessions without one vanish."""
    ch = channels.select("session_id", "shop_id", *CHANNEL_COLUMNS)
    return metrics.join(ch, ["session_id", "shop_id"], "inner")


def order_revenue(traffic: DataFrame, orders: DataFrame, channels: DataFrame) -> DataFrame:
    """``orders`` and ``amount`` per date, platform and channel.

    An active order counts once for each channel of the sessions that show it,
    with the sum of its active child orders.  Repeated rows change nothing."""
    child = (orders.where((F.col("ordr_activ_flg") == 1) & (F.col("parnt_ordr_code") != ""))
             .groupBy("ds", "parnt_ordr_code", "ordr_code").agg(F.max("pay_amt").alias("pay_amt")))
    paid = child.groupBy("ds", F.col("parnt_ordr_code").alias("ordr_code")).agg(F.coalesce(F.sum("pay_amt"), F.lit(0.0)).alias("paid"))
    shown = traffic.where((F.col("ordr_code") != "") & (F.col("shop_id") != "")).select("ds", "session_id", "shop_id", "ordr_code").distinct()
    sources = channels.where(F.col("shop_id") != "").select("session_id", "shop_id", "pltfm_id", "chanl_id").distinct()
    by_source = (shown.join(paid, ["ds", "ordr_code"]).join(sources, ["session_id", "shop_id"])
                 .select("ds", "pltfm_id", "chanl_id", "ordr_code", "paid").distinct())
    return by_source.groupBy("ds", "pltfm_id", "chanl_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("amount"))


def stamp_load_time(df: DataFrame, as_of: "_dt.datetime | None" = None) -> DataFrame:
    """Add ``upt_time``: ``as_of``, or the current time taken once on the driver,
    so every row and every re-evaluation of this frame carries the same value."""
    when = as_of or _dt.datetime.now(_dt.timezone.utc)
    if when.tzinfo is None:
        when = when.replace(tzinfo=_dt.timezone.utc)
    return df.withColumn("upt_time", F.lit(when).cast("timestamp"))
