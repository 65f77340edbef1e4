-- uses: sample_skewness_kurtosis
SELECT sample_id, skewness FROM sample_skewness_kurtosis
