from liftrank.operators.bests import personal_bests, typed_entries

EDGE_CSV = """row_id,Name,Sex,Event,Equipment,Age,BodyweightKg,Best3SquatKg,Best3BenchKg,Best3DeadliftKg,TotalKg
1,A,M,SBD,Raw,25,83,200,130,240,570
2,A,M,SBD,Wraps,26,83.5,220,125,240,585
3,B,F,SBD,Raw,19,42.5,90,50,110,250
4,C,M,BD,Raw,30,93,,150,250,400
5,D,M,SBD,Raw,20,,120,80,150,350
6,E,F,SBD,Raw,35,63,-100,-60,,
7,G,Mx,SBD,Raw,28,70,140,90,170,400
8,H,M,SBD,Raw,40,120.5,180,70,200,450
9,H,F,SBD,Raw,23,57,110,75,130,315
10,J,M,SBD,Raw,,74,150,100,180,430
11,J,F,SBD,Single-ply,31,84,150,85,175,410
11,J,F,SBD,Single-ply,31,84,150,85,175,410
"""


def edge_entries(spark, tmp_path):
    # Small made-up entries covering ties, namesakes, juniors and missing values.
    p = tmp_path / "edge.csv"
    p.write_text(EDGE_CSV)
    return spark.read.option("header", True).csv(str(p))


def test_edge_cases(spark, tmp_path):
    b = personal_bests(typed_entries(edge_entries(spark, tmp_path)))
    rows = {(r.Name, r.Sex): r for r in b.collect()}
    assert len(rows) == 9
    a = rows[("A", "M")]
    assert (a.Best3SquatKg, a.Best3BenchKg, a.Best3DeadliftKg, a.TotalKg) == (220, 130, 240, 585)
    assert (a.SquatEquipment, a.SquatWeightClassKg, a.BenchEquipment, a.BenchWeightClassKg) == ("Wraps", "93kg", "Raw", "83kg")
    assert a.DeadliftEquipment == "Raw"  # tie at 240: lowest row_id wins
    assert abs(a.TotalWilks - 467.3528) < 1e-3
    assert rows[("B", "F")].TotalWeightClassKg == "43kg"
    assert abs(rows[("B", "F")].TotalWilks - 435.5866) < 1e-3
    c = rows[("C", "M")]
    assert c.Best3SquatKg == 0 and c.SquatEquipment is None and c.SquatWilks == 0
    assert abs(c.TotalWilks - 301.7639) < 1e-3
    d = rows[("D", "M")]
    assert d.TotalWeightClassKg is None and d.TotalWilks == 0 and d.TotalBodyweightKg == 0
    assert ("E", "F") not in rows
    assert rows[("G", "Mx")].TotalWeightClassKg is None
    assert abs(rows[("G", "Mx")].TotalWilks - 481.6698) < 1e-3
    assert rows[("H", "M")].Best3BenchKg == 70 and rows[("H", "M")].TotalWeightClassKg == "120kg+"
    assert rows[("H", "F")].TotalWeightClassKg == "57kg"
    assert rows[("J", "F")].Best3BenchKg == 85 and rows[("J", "F")].TotalWeightClassKg == "84kg"


def test_bests_independent_of_partitioning(spark, sf001):
    e = typed_entries(spark.read.parquet(f"{sf001}/meet_entries.parquet"))
    a = personal_bests(e)
    b = personal_bests(e.repartition(13, "row_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bests_plan_has_one_shuffle(spark, sf001):
    e = typed_entries(spark.read.parquet(f"{sf001}/meet_entries.parquet"))
    plan = personal_bests(e)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
