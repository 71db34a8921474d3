"""Data-quality audits of the sources and of the master-data lookups.

Each audit aggregates before it joins: fact tables are reduced to one row per
code (partial aggregation runs before the shuffle), and only those small
results meet the masters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart import schema as S
from finmart.functions import as_measure, sum_or_zero
from finmart.sources.load import write_validation_table


def _unpivot_levels(df: DataFrame, with_text: bool) -> DataFrame:
    """One row per input row and product level: (level, code[, description])."""
    structs = []
    for level, code_col, text_col, _, _ in S.PRODUCT_LEVELS:
        fields = [F.lit(level).alias("level"), F.col(code_col).alias("code")]
        if with_text:
            fields.append(F.col(text_col).alias("description"))
        structs.append(F.struct(*fields))
    return df.select(F.inline(F.array(*structs)))


def product_lookups(material_sales: DataFrame) -> DataFrame:
    """Distinct (level, code, description) triples of the four product levels.

    Distinct on the pair, so a code with two texts (case or a trailing blank)
    gives two rows; a pair with a NULL part appears once.
    """
    return _unpivot_levels(material_sales, with_text=True).distinct()


def lookup_fanout_audit(material_sales: DataFrame, company_codes: DataFrame) -> DataFrame:
    """Master codes that match more than one lookup row, and so repeat growth measures.

    Product levels: codes with more than one distinct text (a NULL text counts
    as one value). Company: codes present in more than one master row.
    """
    pairs = _unpivot_levels(material_sales, with_text=True).where(F.col("code").isNotNull())
    texts = pairs.groupBy("level", "code").agg(
        (
            F.count_distinct(F.col("description"))
            + F.max(F.when(F.col("description").isNull(), F.lit(1)).otherwise(F.lit(0)))
        ).cast("bigint").alias("n_matches")
    )
    companies = (
        company_codes.where(F.col("comp_code").isNotNull())
        .groupBy(F.col("comp_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("n_matches"))
        .select(F.lit("company").alias("level"), "code", "n_matches")
    )
    return texts.unionByName(companies).where(F.col("n_matches") > 1)


def repeated_source_rows(pnl_lines: DataFrame, growth_lines: DataFrame) -> DataFrame:
    """Source records delivered more than once, per table and record id."""

    def repeats(df: DataFrame, table: str, id_col: str) -> DataFrame:
        return (
            df.groupBy(F.col(id_col).alias("record_id"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), F.col("record_id").cast("bigint"), "copies")
        )

    return repeats(pnl_lines, "pnl_lines", S.PNL_RECORD_ID).unionByName(
        repeats(growth_lines, "growth_lines", S.GROWTH_RECORD_ID)
    )


def unmatched_company_codes(growth_lines: DataFrame, company_codes: DataFrame) -> DataFrame:
    """Growth company codes the company master lacks, with the rows and net sales that lose labels.

    NULL codes never match and form one row with a NULL code.
    """
    per_code = growth_lines.groupBy(F.col("comp_code").alias("COMP_CODE")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        as_measure(sum_or_zero(F.col("mbns_cp"))).alias("net_sales_cp"),
    )
    known = company_codes.select(F.col("comp_code").alias("COMP_CODE")).distinct()
    return per_code.join(known, on="COMP_CODE", how="left_anti")


def unmatched_product_codes(growth_lines: DataFrame, material_sales: DataFrame) -> DataFrame:
    """Growth product codes of each level that the material master lacks; NULL codes never match."""
    per_code = _unpivot_levels(growth_lines, with_text=False).groupBy("level", "code").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    known = _unpivot_levels(material_sales, with_text=False).distinct()
    return per_code.join(known, on=["level", "code"], how="left_anti")


ISSUE_COMPANY_NULL = "company_null"
ISSUE_COMPANY_UNKNOWN = "company_unknown"
ISSUE_PRODUCT_UNASSIGNED = "product_unassigned"
ISSUE_MEASURE_NULL = "measure_null"
# Product codes that mean "not assigned".
UNASSIGNED_PRODUCT_CODES = ("", "NULL")


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def growth_line_issues(growth_lines: DataFrame, company_codes: DataFrame) -> DataFrame:
    """One row per growth record and issue found before labelling; clean records do not appear.

    Issues: ``company_null``, ``company_unknown`` (code absent from the master),
    ``product_unassigned`` (a level code NULL, '' or 'NULL') and
    ``measure_null`` (an amount NULL). The growth job itself is unaffected;
    :func:`validate_growth_lines` writes the result to a validation table.
    """
    known = company_codes.select(F.col("comp_code").alias("_known_code")).distinct()
    flagged = growth_lines.join(known, growth_lines["comp_code"] == known["_known_code"], "left")
    products = [
        F.col(code).isNull() | F.col(code).isin(*UNASSIGNED_PRODUCT_CODES) for _, code, _, _, _ in S.PRODUCT_LEVELS
    ]
    measures = [F.col(m).isNull() for m in S.GROWTH_AMOUNTS]
    issues = F.array(
        F.when(F.col("comp_code").isNull(), F.lit(ISSUE_COMPANY_NULL)),
        F.when(F.col("comp_code").isNotNull() & F.col("_known_code").isNull(), F.lit(ISSUE_COMPANY_UNKNOWN)),
        F.when(_any(products), F.lit(ISSUE_PRODUCT_UNASSIGNED)),
        F.when(_any(measures), F.lit(ISSUE_MEASURE_NULL)),
    )
    return flagged.select(
        F.col(S.GROWTH_RECORD_ID).cast("bigint").alias("RECORDID"),
        F.col(S.GROWTH_LOAD_TIME).alias("LOAD_TS"),
        F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
    )


def validate_growth_lines(growth_lines: DataFrame, company_codes: DataFrame, issues_target: str, mode: str = "overwrite") -> DataFrame:
    """Write the issues of these growth records to a validation table; return every record unchanged.

    The growth job continues with all records (issues are reported, never
    filtered out), so labelling and totals are not affected by validation.
    """
    write_validation_table(growth_line_issues(growth_lines, company_codes), issues_target, mode=mode)
    return growth_lines
