SELECT portfolio_id, claim_id, max(source) AS origin,
       count(*) FILTER (source = 'manual') AS manual_mentions
FROM (SELECT portfolio_id, claim_id, 'query' AS source FROM eligible_claims
      UNION ALL SELECT portfolio_id, claim_id, 'manual' FROM manual_claims WHERE claim_id <> '')
GROUP BY ALL
