SELECT
    regulation_id,
    if(regulation_id BETWEEN 11537 AND 11539, 'SMZ - PA - 04 RON MCMANUS MEMORIAL REEF', zone) AS zone
FROM regulations
