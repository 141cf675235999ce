-- uses: plan_chart_bundles
SELECT fmp, slices
FROM plan_chart_bundles
