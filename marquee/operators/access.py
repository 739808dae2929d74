"""Admin pairing codes: issue, verify, and promote to admin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas as S
from marquee.operators.booking import ORDER, max_id, number_in_order
from marquee.operators.changes import apply_changes
from marquee.sources.requests import requests_of
from marquee.sources.tables import Tables

# Issued codes: exactly six upper-case letters or digits.
CODE_PATTERN = r"^[A-Z0-9]{6}\z"
CODE_TTL = "INTERVAL 5 MINUTES"
PROMOTED = "PROMOTED_TO_ADMIN"


def register_pairing_codes(db: Tables) -> DataFrame:
    """Issued codes with their five-minute expiry; malformed codes are rejected."""
    req = requests_of(db.tool_calls, "issue_pairing_code")
    ok = F.coalesce(F.col("code").rlike(CODE_PATTERN), F.lit(False))
    return req.select("request_id", "telegram_id", "code",
                      F.when(ok, F.col("ts")).alias("created_at"),
                      F.when(ok, F.col("ts") + F.expr(CODE_TTL)).alias("expires_at"),
                      F.when(ok, "accepted").otherwise("rejected").alias("status"),
                      F.when(~ok, "bad_code").alias("reason"))


def _issued(db: Tables) -> DataFrame:
    return (register_pairing_codes(db).filter(F.col("status") == "accepted")
            .select(F.col("request_id").alias("issue_request_id"), "telegram_id", "code",
                    F.col("created_at").alias("issued_at"), "expires_at"))


def verify_pairing_codes(db: Tables) -> DataFrame:
    """Each redeem attempt checked against issued codes (same code and sender, in time)."""
    attempts = requests_of(db.tool_calls, "redeem_pairing_code").select("request_id", "ts", "telegram_id", "code")
    issued = _issued(db)
    hits = (attempts.join(issued, ["code", "telegram_id"])
            .filter((F.col("issued_at") <= F.col("ts")) & (F.col("expires_at") > F.col("ts")))
            .groupBy("request_id").agg(F.min("issue_request_id").alias("issue_request_id")))
    return (attempts.join(hits, "request_id", "left")
            .select("request_id", "telegram_id", "code", F.col("issue_request_id").isNotNull().alias("valid"),
                    "issue_request_id"))


def promote_admins(db: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The first valid attempt per code promotes its sender and consumes the code."""
    attempts = requests_of(db.tool_calls, "redeem_pairing_code").select(*ORDER, "telegram_id", "code")
    checked = verify_pairing_codes(db).filter("valid").select("request_id")
    valid = attempts.join(checked, "request_id", "left_semi")
    winners = (valid.groupBy("code").agg(F.min_by(F.struct(*ORDER, "telegram_id"), F.struct(*ORDER)).alias("w"))
               .select("code", "w.*"))
    existing = (db.users.filter(F.col("telegram_id").isNotNull())
                .groupBy("telegram_id").agg(F.min("id").alias("user_id")))
    w = winners.join(existing, "telegram_id", "left")
    # A sender without a user is created once, at their first promotion.
    firsts = (w.filter(F.col("user_id").isNull()).groupBy("telegram_id")
              .agg(F.min_by(F.struct(*ORDER), F.struct(*ORDER)).alias("f")).select("telegram_id", "f.*"))
    created = number_in_order(firsts, max_id(db.users), "new_user_id")
    w = (w.join(created.select("telegram_id", "new_user_id", F.col("request_id").alias("_creator")),
                "telegram_id", "left"))
    result = w.select("request_id", "telegram_id", "code",
                      F.coalesce("user_id", "new_user_id").alias("user_id"),
                      (F.col("user_id").isNull() & (F.col("request_id") == F.col("_creator"))).alias("created"))
    tg = F.col("telegram_id").cast("string")
    new_users = created.select(
        F.col("new_user_id").alias("id"), tg.alias("username"), F.lit(S.ADMIN).cast("long").alias("type_user_id"),
        F.concat(tg, F.lit("@admin.com")).alias("email"), tg.alias("phone_number"), "telegram_id",
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    promoted_ids = w.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    users = apply_changes(db.users, promoted_ids.withColumn("type_user_id", F.lit(S.ADMIN).cast("long")),
                          ["type_user_id"]).unionByName(new_users)
    codes = register_pairing_codes(db).filter(F.col("status") == "accepted")
    remaining_codes = codes.join(winners.select("code"), "code", "left_anti").select(
        F.col("request_id").alias("id"), "code", "telegram_id", "expires_at", "created_at")
    log = number_in_order(winners.select(*ORDER, "telegram_id"), 0, "id").select(
        "id", F.col("telegram_id").alias("admin_id"), F.lit(PROMOTED).alias("action"),
        F.lit('{"code_used": true}').alias("payload"), F.lit(None).cast("string").alias("ip_address"),
        F.lit(None).cast("string").alias("user_agent"), F.col("ts").alias("created_at"))
    return result, {"users": users, "pairing_codes": remaining_codes, "admin_actions_log": log}
